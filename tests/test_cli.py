"""The command line lists the reports and writes one."""

from __future__ import annotations

import os

from ledgerspark.__main__ import main, reports
from ledgerspark.sources.reports import read_report


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"cash_flow", "refresh_dashboard", "stream_cash_flow", "ingest_ledger"} <= listed
    assert listed == set(reports())


def test_writes_a_report(spark, sample_dir, tmp_path):
    out = os.path.join(str(tmp_path), "flow")
    assert main(["monthly_totals", sample_dir, out, "--format", "json"]) == 0
    assert read_report(spark, out).count() > 0


def test_rejects_unknown_report():
    assert main(["no_such_report", "x", "y"]) == 2
