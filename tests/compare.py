"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ("circuits", "races", "constructors", "drivers", "results", "lap_times", "pit_stops", "qualifying")


def duck_query(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with each Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    """A comparable form: numbers rounded (integral floats as ints), dates and
    times as ISO text of a naive UTC datetime."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (datetime, date)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (int,)):
        return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    pdf = pdf[columns].astype(object)
    return Counter(tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns, dtype=object)


def assert_same(spark_df, expected: pd.DataFrame, ignore: tuple[str, ...] = (), digits: int = 6):
    """Same columns (names, order) and the same multiset of rows."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    cols = [c for c in spark_df.columns if c not in ignore]
    got = rows_of(spark_rows(spark_df), cols, digits)
    want = rows_of(expected, cols, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
