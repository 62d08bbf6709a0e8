"""What came before each event of an entity: totals, and the latest few events.

A window over an entity's whole history would put all of a prolific entity's
events into one ordered partition. Here each (entity, chunk) is ordered by
itself, and one row per chunk carries the totals and the latest events on to
later chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_history(
    events: DataFrame, entity: str, chunk: str, order: list[str], totals: dict[str, Column], recent: dict[str, Column], last: int
) -> DataFrame:
    """``events`` with sums over the entity's earlier events: all of them for ``totals``, the latest ``last`` for ``recent``.

    ``events`` has one row per entity and event; ``chunk`` (a year, say) must
    never decrease along ``order``. A NULL value adds nothing, and a sum over
    no event is 0.
    """
    in_chunk = Window.partitionBy(entity, chunk).orderBy(*order)
    number = lambda column: F.coalesce(column.cast("double"), F.lit(0.0))
    event = F.struct(F.lit(True).alias("happened"), *(number(column).alias(name) for name, column in recent.items()))
    placed = events.select(
        "*",
        *(number(column).alias(f"__{name}") for name, column in totals.items()),
        F.collect_list(event).over(in_chunk.rowsBetween(-last, 0)).alias("__latest"),
    )
    chunks = placed.groupBy(entity, chunk).agg(
        F.max_by("__latest", F.struct(*order)).alias("__latest"), *(F.sum(f"__{name}").alias(f"__{name}") for name in totals)
    )
    # Each chunk holds at least one event, so the latest ones lie in as many chunks at most.
    chunks_before = Window.partitionBy(entity).orderBy(chunk)
    carried = chunks.select(
        entity,
        chunk,
        F.flatten(F.collect_list("__latest").over(chunks_before.rowsBetween(-last, -1))).alias("__carried_latest"),
        *(F.sum(f"__{name}").over(chunks_before.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__carried_{name}") for name in totals),
    )
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(*events.columns, "__latest", *(F.sum(f"__{name}").over(before).alias(f"__{name}") for name in totals))
    earlier = F.concat("__carried_latest", F.slice("__latest", F.lit(1), F.size("__latest") - 1))
    joined = placed.join(carried, [entity, chunk]).withColumn("__latest", F.slice(F.reverse(earlier), 1, last))
    return joined.select(
        *events.columns,
        *((number(F.col(f"__carried_{name}")) + number(F.col(f"__{name}"))).alias(name) for name in totals),
        *(F.aggregate(F.col("__latest")[name], F.lit(0.0), lambda total, value: total + value).alias(name) for name in recent),
    )
