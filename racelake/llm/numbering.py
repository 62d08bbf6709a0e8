"""Row numbers and running totals over a whole table, without a global window.

A window with no partition key would pull every row into one task. Here the
table is range-sorted and stored once; each partition then needs only the
totals of the partitions before it, which is one small row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelake.sources.lake import stored

_PLACE, _PART = "__place", "__part"
_ROWS_IN_PART = 33  # monotonically_increasing_id keeps the partition above these bits


def _placed(df: DataFrame, order_by: list[Column]) -> DataFrame:
    placed = stored(df.orderBy(*order_by).withColumn(_PLACE, F.monotonically_increasing_id()))
    return placed.withColumn(_PART, F.shiftright(_PLACE, _ROWS_IN_PART))


def _before_part(placed: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per partition, the sums over all partitions before it."""
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(_PART).agg(*(F.sum(value).alias(f"__{name}") for name, value in sums.items()))
    return totals.select(_PART, *(F.coalesce(F.sum(f"__{name}").over(earlier), F.lit(0)).alias(f"__{name}") for name in sums))


def numbered(df: DataFrame, order_by: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with the 0-based number of each row in the given order (ties in any order)."""
    placed = _placed(df, order_by)
    offsets = _before_part(placed, {name: F.lit(1)})
    in_part = F.col(_PLACE).bitwiseAND((1 << _ROWS_IN_PART) - 1)
    return placed.join(offsets, _PART).select(*df.columns, (F.col(f"__{name}") + in_part).alias(name))


def with_running_totals(df: DataFrame, order_by: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with, for each name in ``sums``, that value summed over all earlier rows."""
    placed = _placed(df, order_by)
    earlier = Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.select(
        "*", *(F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias(f"__in_{name}") for name, value in sums.items())
    )
    return local.join(_before_part(placed, sums), _PART).select(
        *df.columns, *((F.col(f"__{name}") + F.col(f"__in_{name}")).alias(name) for name in sums)
    )
