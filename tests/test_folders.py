"""Results of one job can be read side by side, and what a run leaves behind is removed."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from ledgerspark import jobs
from ledgerspark.session import workspace_dir
from ledgerspark.sources import reports
from ledgerspark.sources.folders import current_version, steps_removed, stored_step

STEPPED = ["expense_statement", "investment_statement", "installment_detail", "recurring_payees", "owner_history",
           "compare_with_peers", "suggest_categories", "third_party_expenses"]


@pytest.mark.parametrize("name", STEPPED + ["ingest_ledger", "validate_landed_pages", "write_report", "merge_snapshot_into_ledger"])
def test_two_results_side_by_side(spark, sample_dir, name):
    first, second = (getattr(jobs, name)(spark, sample_dir) for _ in range(2))
    assert first.count() == second.count() == first.join(second, first.columns, "left_semi").count() + first.filter(
        " OR ".join(f"`{c}` IS NULL" for c in first.columns)).count()


def test_installments_of_two_months_can_be_joined(spark, sample_dir):
    months = [jobs.installment_detail(spark, sample_dir, month=m).select("ledger_id", "txn_id") for m in ("Novembro", "Dezembro")]
    both = months[0].intersect(months[1]).count()
    assert 0 < both <= months[1].distinct().count()


def test_steps_are_removed_after_their_block(spark, sample_dir):
    folder = os.path.join(workspace_dir(spark), "steps")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    with steps_removed(spark):
        rows = jobs.expense_statement(spark, sample_dir).count()
        assert len(set(os.listdir(folder)) - before) == 1
    assert rows > 0 and set(os.listdir(folder)) == before


def test_steps_are_removed_when_the_application_ends(tmp_path):
    program = (
        "from ledgerspark.session import get_session\n"
        "from ledgerspark.sources.folders import stored_step\n"
        f"spark = get_session(master='local[1]', conf={{'spark.checkpoint.dir': {str(tmp_path)!r}}})\n"
        "print(stored_step(spark.range(3), 'numbers').count())\n"
    )
    found = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, timeout=120)
    assert found.stdout.strip() == "3"
    assert os.listdir(tmp_path / "steps") == []


def test_a_rerun_leaves_the_report_being_read(spark, tmp_path):
    path = str(tmp_path / "report")
    first = reports.write_report(spark.range(3), path, "json")
    second = reports.write_report(spark.range(5), path)
    assert (first.count(), second.count(), reports.read_report(spark, path).count()) == (3, 5, 5)
    assert current_version(spark, path)[1]["format"] == "parquet"
    with pytest.raises(FileNotFoundError):
        reports.read_report(spark, str(tmp_path / "none"))


def test_stored_steps_keep_rows_and_types(spark):
    rows = spark.createDataFrame([(1, None), (None, "x")], "a int, b string")
    back = stored_step(rows, "pairs")
    assert back.schema == rows.schema and set(back.collect()) == set(rows.collect())
