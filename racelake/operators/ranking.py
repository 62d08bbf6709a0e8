"""Ranks with SQL ``rank()`` semantics: ties share a rank and leave a gap.

``rank_within`` ranks inside groups (a season's standings) with an ordinary
window, since each group is small. ``rank_all`` ranks a whole table by one
measure without a global window: a window with no partition key would pull
every row into one task. Instead the distinct values are counted, split into
value ranges at approximate quantiles, prefix-summed inside each range in
parallel, and offset by the totals of the higher ranges (one row per range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def rank_within(df: DataFrame, partition_by: list[str], order_by: list[Column], name: str = "rank") -> DataFrame:
    """``rank() over (partition by ... order by ...)``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w))


def rank_all(df: DataFrame, measure: str, name: str, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """``rank() over (order by measure desc nulls last)`` computed in parallel.

    rank(v) = 1 + number of rows whose measure is greater than v; NULL ranks
    below every number. The only values brought to the driver are the range
    boundaries (at most ``ranges - 1`` numbers).
    """
    # The input is read by three branches below; store it once so the plan
    # that produced it (scans, joins, aggregates) is not run three times.
    df = df.checkpoint(eager=True)
    counts = df.groupBy(measure).agg(F.count(F.lit(1)).alias("__n"))
    probs = [i / ranges for i in range(1, ranges)]
    # Boundaries come straight from the stored rows; any boundaries are
    # correct, quantiles only keep the ranges even.
    bounds = sorted(set(df.where(F.col(measure).isNotNull()).approxQuantile(measure, probs, 0.001)))

    value = F.col(measure)
    # Range index grows as values fall; NULLs take the last index.
    higher = sum((F.when(value < F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
    bucket = F.when(value.isNull(), F.lit(len(bounds) + 1)).otherwise(higher)
    bucketed = counts.withColumn("__bucket", bucket)

    in_bucket = Window.partitionBy("__bucket").orderBy(F.desc_nulls_last(measure)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = bucketed.withColumn("__before", F.coalesce(F.sum("__n").over(in_bucket), F.lit(0)))

    # One row per range: how many rows lie in ranges of greater values.
    totals = bucketed.groupBy("__bucket").agg(F.sum("__n").alias("__total"))
    offsets = totals.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__total").over(
                Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__bucket", "__offset")

    ranks = local.join(F.broadcast(offsets), "__bucket").select(
        F.col(measure).alias("__value"),
        (F.lit(1) + F.col("__offset") + F.col("__before")).cast("int").alias(name),
    )
    return df.join(ranks, F.col(measure).eqNullSafe(F.col("__value")), "inner").drop("__value")


def top_k_with_ties(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked ``k`` or better; ties at the cut are all kept."""
    return ranked.where(F.col(rank_col) <= k)


def leaders(df: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows with ``rank() over (order by measure desc nulls last) <= k``, without ranking.

    rank(v) = 1 + rows with a greater value, so rank <= k exactly when v is at
    least the k-th largest value counted with repeats. That value comes from
    Spark's distributed top-k (each partition keeps k rows; k is the report
    size) and is the only number brought to the driver. NULL ranks below every
    number, so NULL rows lead only when fewer than k values are non-NULL.
    """
    top = df.where(F.col(measure).isNotNull()).orderBy(F.desc(measure)).limit(k)
    kth, found = top.agg(F.min(measure), F.count(F.lit(1))).first()
    if found < k:
        return df
    return df.where(F.col(measure) >= F.lit(kth))
