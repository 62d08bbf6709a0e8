"""Row numbers and running totals over a whole table against plain Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from racelake.llm.numbering import numbered, with_running_totals


def test_row_numbers_and_running_totals(spark):
    values = [(i * 7919 % 1009, i % 13) for i in range(3000)]
    df = spark.createDataFrame(values, "k long, v long").repartition(7)
    got = [(r.k, r.row_number) for r in numbered(df, [F.col("k"), F.col("v")]).orderBy("row_number").collect()]
    assert got == [(k, i) for i, (k, _) in enumerate(sorted(values))]
    total, want = 0, []
    for k, v in sorted(values):
        want.append((k, v, total))
        total += v
    rows = with_running_totals(df, [F.col("k"), F.col("v")], {"before": F.col("v")}).collect()
    assert sorted(map(tuple, rows), key=lambda r: (r[0], r[1], r[2])) == want
