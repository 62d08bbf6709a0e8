"""Readers for raw deliveries.

Two layouts are supported:

* ``tables``: one Parquet table per dataset under a root folder
  (``<root>/results.parquet`` ...), results carrying a ``file_date`` column
  that names the delivery batch of each row.
* ``raw``: the files as the source system sends them. Dated datasets sit in a
  folder per delivery date (``<root>/<file_date>/circuits.csv``); pit stops,
  lap times and qualifying sit at the root as a multi-line JSON document, a
  folder of headerless CSV files and a folder of multi-line JSON documents.

The layout is told from the files unless it is given. Either way a dataset is read with its declared schema (``schemas.RAW``) and
Spark's permissive parsing: a value of the wrong type becomes NULL and the rest
of the row survives.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from racelake.sources import schemas
from racelake.sources.lake import checkpoint_root, list_names, path_exists


@dataclass(frozen=True)
class RawFormat:
    """How one dataset arrives: reader format, reader options and relative path."""

    fmt: str
    path: str
    dated: bool
    options: dict = field(default_factory=dict)


RAW_FORMATS = {
    "circuits": RawFormat("csv", "circuits.csv", True, {"header": "true", "escape": '"', "multiLine": "true"}),
    "races": RawFormat("csv", "races.csv", True, {"header": "true", "escape": '"', "multiLine": "true"}),
    "constructors": RawFormat("json", "constructors.json", True),
    "drivers": RawFormat("json", "drivers.json", True),
    "results": RawFormat("json", "results.json", True),
    "pit_stops": RawFormat("json", "pit_stops.json", False, {"multiLine": "true"}),
    "lap_times": RawFormat("csv", "lap_times", False),
    "qualifying": RawFormat("json", "qualifying", False, {"multiLine": "true"}),
}


def read_files(
    spark: SparkSession, path: str | list[str], schema: StructType, fmt: str, options: dict | None = None
) -> DataFrame:
    """Read a file, or every file of a folder, with a declared schema.

    CSV binds fields by position (a header line is skipped when ``header`` is
    set, extra trailing fields are dropped); JSON binds by exact field name.
    """
    reader = spark.read.schema(schema).options(**(options or {}))
    return reader.format(fmt).load(path)


class Deliveries:
    """Access to the raw datasets of one source root."""

    def __init__(self, spark: SparkSession, root: str, layout: str | None = None):
        if layout not in (None, "tables", "raw"):
            raise ValueError(f"unknown delivery layout {layout!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        raw_files = {"pit_stops.json", "lap_times", "qualifying"}
        self.layout = layout or ("raw" if raw_files & set(list_names(spark, self.root)) else "tables")
        # Jobs store intermediate results with DataFrame.checkpoint; make sure
        # the session has its checkpoint folder before any job plans.
        checkpoint_root(spark)

    def read(self, name: str, file_date: str | None = None) -> DataFrame:
        """The raw rows of one dataset; for dated datasets optionally one batch.

        Without ``file_date``, raw results are read from all dated folders at
        once, each row with its folder's date, and other dated datasets from
        the latest folder that has them.
        """
        schema = schemas.RAW[name]
        if self.layout == "tables":
            df = read_files(self.spark, f"{self.root}/{name}.parquet", schema, "parquet")
            if file_date is not None and name == "results":
                df = df.where(F.col("file_date") == F.lit(file_date))
            return df
        spec = RAW_FORMATS[name]
        if name == "results":
            return self._dated_results([file_date or "*"])
        if spec.dated:
            if file_date is None:
                file_date = max(self._dated_folders(spec.path))
            path = f"{self.root}/{file_date}/{spec.path}"
        else:
            path = f"{self.root}/{spec.path}"
        return read_files(self.spark, path, schema, spec.fmt, spec.options)

    def _dated_results(self, folders: list[str]) -> DataFrame:
        """Raw results of some dated folders, each row with its folder's date."""
        spec = RAW_FORMATS["results"]
        rows = read_files(self.spark, [f"{self.root}/{folder}/{spec.path}" for folder in folders], schemas.RESULT_FIELDS, spec.fmt, spec.options)
        folder = F.regexp_extract("_metadata.file_path", rf"([^/]+)/{spec.path}(/[^/]*)?$", 1)
        return rows.select("*", folder.alias("file_date"))

    def results_batches(self, dates: list[str]) -> DataFrame:
        """The results rows of several delivery dates, each row with its date, in one scan."""
        if self.layout == "tables":
            return self.read("results").where(F.col("file_date").isin(list(dates)))
        return self._dated_results(list(dates))

    def batch_dates(self) -> list[str]:
        """Delivery dates of results, oldest first.

        Only the distinct dates reach the driver: one short string per weekly
        delivery, never the rows themselves.
        """
        if self.layout == "tables":
            rows = (
                self.read("results")
                .where(F.col("file_date").isNotNull())
                .select("file_date")
                .distinct()
                .orderBy("file_date")
                .collect()
            )
            return [r.file_date for r in rows]
        return self._dated_folders(RAW_FORMATS["results"].path)

    def _dated_folders(self, file: str) -> list[str]:
        """Names of the folders under the root that hold ``file``, oldest first."""
        return sorted(n for n in list_names(self.spark, self.root) if path_exists(self.spark, f"{self.root}/{n}/{file}"))

    # Convenience accessors for the eight datasets.
    def circuits(self) -> DataFrame:
        return self.read("circuits")

    def races(self) -> DataFrame:
        return self.read("races")

    def constructors(self) -> DataFrame:
        return self.read("constructors")

    def drivers(self) -> DataFrame:
        return self.read("drivers")

    def results(self, file_date: str | None = None) -> DataFrame:
        return self.read("results", file_date)

    def lap_times(self) -> DataFrame:
        return self.read("lap_times")

    def pit_stops(self) -> DataFrame:
        return self.read("pit_stops")

    def qualifying(self) -> DataFrame:
        return self.read("qualifying")

    def status(self) -> DataFrame:
        """The finish-status texts, kept as ``<root>/status.parquet`` in either layout."""
        return read_files(self.spark, f"{self.root}/status.parquet", schemas.STATUS, "parquet")
