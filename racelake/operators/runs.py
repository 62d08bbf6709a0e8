"""Longest run of consecutive flagged events per entity (winning streaks,
points streaks), computed without ordering an entity's whole history in one
window partition.

Events are ordered per entity and split into chunks (seasons). Runs inside a
chunk come from the gaps-and-islands method over a window on (entity, chunk).
Only islands touching a chunk's first or last event can continue into a
neighbouring chunk; at most two per chunk, they are chained in a second,
small window per entity. A prolific entity therefore never puts more than one
season of events into a single ordered partition, and the final pick per
entity is an aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def longest_runs(
    events: DataFrame,
    entity: str,
    chunk: str,
    order: list[str],
    flag: str,
    start_col: str,
    length_name: str = "longest_streak",
    start_name: str = "streak_start",
) -> DataFrame:
    """Per entity with at least one flagged event: the longest run and where it starts.

    ``events`` has one row per event with ``entity``, ``chunk`` (a grouping
    that is ordered consistently with ``order``, such as the season), the
    ``order`` columns and a boolean ``flag``. Ties between equally long runs go
    to the earliest. ``start_col`` names the event column reported as the
    run's start.
    """
    # Events and islands are each read by two branches below; store them once
    # instead of re-running the plans that produced them.
    events = events.repartition(entity, chunk).checkpoint(eager=True)
    key: Column = F.struct(*[F.col(c) for c in order])
    in_chunk = Window.partitionBy(entity, chunk).orderBy(*order)
    numbered = events.select(
        entity, chunk, flag, start_col, key.alias("__key"),
        F.row_number().over(in_chunk).alias("__rn"),
        F.count(F.lit(1)).over(Window.partitionBy(entity, chunk)).alias("__n"),
    )
    flagged_w = Window.partitionBy(entity, chunk).orderBy("__key")
    islands = (
        numbered.where(F.col(flag))
        .withColumn("__grp", F.col("__rn") - F.row_number().over(flagged_w))
        .groupBy(entity, chunk, "__grp")
        .agg(
            F.count(F.lit(1)).alias("__len"),
            F.min("__rn").alias("__first"),
            F.max("__rn").alias("__last"),
            F.first("__n").alias("__n"),
            F.min_by(F.struct("__key", F.col(start_col).alias("__start")), "__rn").alias("__begin"),
        )
        .withColumn("__touch_start", F.col("__first") == 1)
        .withColumn("__touch_end", F.col("__last") == F.col("__n"))
        .checkpoint(eager=True)
    )

    # Position of each chunk in the entity's own sequence of chunks.
    chunk_index = (
        events.select(entity, chunk)
        .distinct()
        .withColumn("__chunk_idx", F.row_number().over(Window.partitionBy(entity).orderBy(chunk)))
    )
    boundary = islands.where(F.col("__touch_start") | F.col("__touch_end")).join(chunk_index, [entity, chunk])
    seq = Window.partitionBy(entity).orderBy("__chunk_idx", "__first")
    continues = (
        F.col("__touch_start")
        & F.coalesce(F.lag("__touch_end").over(seq), F.lit(False))
        & (F.lag("__chunk_idx").over(seq) == F.col("__chunk_idx") - 1)
    )
    chained = (
        boundary.withColumn("__new", F.when(continues, 0).otherwise(1))
        .withColumn("__chain", F.sum("__new").over(seq.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(entity, "__chain")
        .agg(
            F.sum("__len").alias("__len"),
            F.min_by("__begin", F.struct("__chunk_idx", "__first")).alias("__begin"),
        )
        .select(entity, "__len", "__begin")
    )
    inner = islands.where(~F.col("__touch_start") & ~F.col("__touch_end")).select(entity, "__len", "__begin")
    candidates = chained.unionByName(inner)
    best = candidates.groupBy(entity).agg(
        F.min(F.struct((-F.col("__len")).alias("neg_len"), F.col("__begin.__key").alias("key"),
                       F.col("__begin.__start").alias("start"))).alias("__best")
    )
    return best.select(
        entity,
        (-F.col("__best.neg_len")).cast("int").alias(length_name),
        F.col("__best.start").alias(start_name),
    )
