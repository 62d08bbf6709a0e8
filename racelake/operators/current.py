"""Current results: what the archive holds once corrections are applied.

A race can be delivered again in a later batch as a correction, and lines can
be sent twice within a batch. The current rows of a race are the rows of the
latest delivery that holds it, each identical line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str = "race_id",
    version: str = "file_date",
    distinct: bool = True,
    keep_null_key: bool = False,
) -> DataFrame:
    """Rows of the greatest ``version`` per ``key``; NULL keys are left out
    unless ``keep_null_key``, in which case they form one group.

    One shuffle on ``key``: the max over the key's window and the de-duplication
    both run on that partitioning (the distinct groups on all columns, which
    include ``key``, so no second exchange is planned). Races are small groups,
    so no partition is skewed by this key.
    """
    w = Window.partitionBy(key)
    latest = (
        (df if keep_null_key else df.where(F.col(key).isNotNull()))
        .withColumn("__latest", F.max(version).over(w))
        .where(F.col(version) == F.col("__latest"))
        .drop("__latest")
    )
    return latest.dropDuplicates() if distinct else latest


def current_results(results: DataFrame) -> DataFrame:
    """Current rows of a processed-shape results table (``race_id``, ``file_date``)."""
    return latest_per_key(results, "race_id", "file_date")
