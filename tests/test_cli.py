"""The command line lists reports and writes one."""

from __future__ import annotations

import os
import tempfile

from racelake.__main__ import main, report_jobs


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "dominant_drivers_by_year" in names and names == sorted(report_jobs())


def test_report_writes_rows(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "standings")
    assert main(["report", "driver_standings", "--source", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
