"""Spreads work over a cluster: rows over tasks, and independent jobs side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str, rows: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with equal ``keys`` in one partition and about ``rows`` rows in each.

    A fixed number of partitions, or one chosen by compressed bytes, lets the
    rows that a task sorts or deduplicates grow with the input. Here more input
    means more tasks. The rows are counted first; on Parquet tables that reads
    little more than the file footers.
    """
    return df.repartition(1 + df.count() // rows, *keys)


def run_together(tasks: list, at_once: int | None = None) -> None:
    """Run independent Spark jobs from several threads, all or ``at_once`` at a time, started in order.

    Spark schedules jobs from concurrent threads side by side, so small
    tables load while a large one is still writing instead of queueing
    behind it. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(1, len(tasks))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()
