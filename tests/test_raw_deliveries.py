"""Raw delivery files (CSV, JSON lines, multi-line JSON, dated folders) load to
the same processed tables as the Parquet deliveries they were written from."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from racelake.plans import ingest
from racelake.sources import schemas
from racelake.sources.deliveries import Deliveries
from racelake.sources.lake import Lake
from tests.compare import assert_same, spark_rows

FILE_DATE = "2021-03-21"


def _json_default(value):
    return value.isoformat()


def _write_json_lines(rows, path):
    with open(path, "w", encoding="utf-8") as out:
        for row in rows:
            out.write(json.dumps(row, default=_json_default, ensure_ascii=False) + "\n")


@pytest.fixture(scope="module")
def raw_root(spark, odd):
    """The odd tables written out in the shapes the source system sends."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dated = os.path.join(root, FILE_DATE)
    os.makedirs(dated)
    tables = Deliveries(spark, odd)

    def rows(name, where=None):
        df = tables.read(name)
        if where is not None:
            df = df.where(where)
        return [r.asDict(recursive=True) for r in df.collect()]

    for name in ("circuits", "races"):
        pdf = tables.read(name).toPandas()
        # Races gain an extra trailing field the loader must ignore.
        if name == "races":
            pdf["extra"] = "ignored"
        pdf.to_csv(os.path.join(dated, f"{name}.csv"), index=False, na_rep="")
    for name in ("constructors", "drivers"):
        _write_json_lines(rows(name), os.path.join(dated, f"{name}.json"))
    result_rows = rows("results", F.col("file_date") == FILE_DATE)
    for r in result_rows:
        r.pop("file_date")
    _write_json_lines(result_rows, os.path.join(dated, "results.json"))
    # Made up for the test: one broken line, which must load as an all-NULL row.
    with open(os.path.join(dated, "results.json"), "a", encoding="utf-8") as out:
        out.write("{not json\n")

    with open(os.path.join(root, "pit_stops.json"), "w", encoding="utf-8") as out:
        json.dump(rows("pit_stops"), out, default=_json_default, ensure_ascii=False, indent=1)

    laps = tables.read("lap_times").toPandas()
    os.makedirs(os.path.join(root, "lap_times"))
    half = len(laps) // 2
    laps.iloc[:half].to_csv(os.path.join(root, "lap_times", "part1.csv"), index=False, header=False, na_rep="")
    laps.iloc[half:].to_csv(os.path.join(root, "lap_times", "part2.csv"), index=False, header=False, na_rep="")

    quali = rows("qualifying")
    os.makedirs(os.path.join(root, "qualifying"))
    for i, chunk in enumerate((quali[: len(quali) // 2], quali[len(quali) // 2:])):
        with open(os.path.join(root, "qualifying", f"part{i}.json"), "w", encoding="utf-8") as out:
            json.dump(chunk, out, default=_json_default, ensure_ascii=False, indent=1)
    return root


@pytest.mark.parametrize("dataset", ["constructors", "drivers", "pit_stops", "qualifying"])
def test_json_deliveries_load_like_parquet(spark, odd, raw_root, dataset):
    raw_lake, table_lake = Lake.scratch(spark, "raw"), Lake.scratch(spark, "tables")
    ingest.load_dataset(Deliveries(spark, raw_root, "raw"), raw_lake, dataset, file_date=FILE_DATE)
    ingest.load_dataset(Deliveries(spark, odd), table_lake, dataset, file_date=FILE_DATE)
    got = ingest.read_processed(spark, raw_lake, dataset)
    want = ingest.read_processed(spark, table_lake, dataset)
    assert_same(got, spark_rows(want), ignore=("ingestion_date",))


@pytest.mark.parametrize("dataset", ["circuits", "races", "lap_times"])
def test_csv_deliveries_keep_keys_and_counts(spark, odd, raw_root, dataset):
    # CSV cannot tell NULL from empty text, so compare keys and numbers only.
    raw_lake = Lake.scratch(spark, "raw-csv")
    ingest.load_dataset(Deliveries(spark, raw_root, "raw"), raw_lake, dataset, file_date=FILE_DATE)
    got = ingest.read_processed(spark, raw_lake, dataset)
    want = Deliveries(spark, odd).read(dataset)
    assert got.count() == want.count()
    key = {"circuits": "circuit_id", "races": "race_id", "lap_times": "race_id"}[dataset]
    raw_key = {"circuits": "circuitId", "races": "raceId", "lap_times": "raceId"}[dataset]
    assert got.agg(F.sum(key)).first()[0] == want.agg(F.sum(raw_key)).first()[0]


def test_results_batch_from_dated_folder(spark, raw_root):
    lake = Lake.scratch(spark, "raw-results")
    deliveries = Deliveries(spark, raw_root, "raw")
    assert deliveries.batch_dates() == [FILE_DATE]
    ingest.load_results(deliveries, lake, "append")
    loaded = ingest.read_processed(spark, lake, "results")
    assert loaded.where(F.col("file_date") != FILE_DATE).count() == 0
    # The broken line is one row with every field NULL except the batch date.
    nulls = loaded.where(F.col("result_id").isNull() & F.col("race_id").isNull() & F.col("points").isNull())
    assert nulls.count() >= 1


def test_declared_schemas_bind_raw_names():
    assert [f.name for f in schemas.LAP_TIMES.fields] == ["raceId", "position", "driverId", "lap", "time", "milliseconds"]
