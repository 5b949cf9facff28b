"""Physical plans stay JVM-side, pushed down and free of cartesian products."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerspark import jobs

HEADLINE = ["cash_flow", "monthly_balance", "top_payees", "expand_installments", "budget_variance",
            "asset_running_balance", "expense_statement", "installment_detail", "page_change_feed",
            "check_snapshot_completeness", "monthly_scorecard", "payee_trend", "ledger_quality_summary",
            "income_tree", "spend_drilldown", "evaluation_month", "liability_summary"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_or_cartesian(spark, sample_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, sample_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                      "SinglePartition"):
        assert forbidden not in plan


def scanned_schemas(df) -> list[str]:
    """The schema each file scan of the physical plan reads."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    schemas = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan parquet") or "FileSourceScan" in leaf.getClass().getName():
            schemas.append(leaf.requiredSchema().simpleString())
    return schemas


def test_scan_reads_only_needed_fields(spark, sample_dir):
    landed = [s for s in scanned_schemas(jobs.cash_flow(spark, sample_dir)) if "properties" in s]
    assert landed
    for schema in landed:
        for unused in ("Favorecido", "Descrição", "Parcela", "Banco", "Transação", "next_cursor", "has_more"):
            assert unused not in schema, (unused, schema)


def test_cutoff_is_pushed_to_the_scan(spark, sample_dir):
    plan = plan_of(jobs.ledger_as_of(spark, sample_dir, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)))
    assert "PushedFilters: [IsNotNull(snapshot_at), LessThanOrEqual(snapshot_at" in plan


def test_lookups_are_broadcast(spark, sample_dir):
    plan = plan_of(jobs.ledger_of(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") >= 2


def test_monthly_measures_combine_before_the_shuffle(spark, sample_dir):
    plan = plan_of(jobs.cash_flow(spark, sample_dir))
    assert "partial_sum" in plan
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning(ledger_id")


def test_version_collapse_is_keyed_by_page(spark, sample_dir):
    plan = plan_of(jobs.ledger_of(spark, sample_dir))
    assert "hashpartitioning(ledger_id#" in plan and "page_id#" in plan.split("hashpartitioning(ledger_id#")[1].split(")")[0]


@pytest.mark.parametrize("name", [
    "monthly_scorecard", "variance_labels", "budget_actuals", "budget_variance", "budget_segments", "investment_goal",
    "evaluation_month", "ledger_year_summary", "top_payees", "payee_trend", "restated_months", "projected_cost",
    "net_worth", "asset_balance", "liability_summary", "asset_running_balance",
])
def test_landed_pages_are_scanned_once(spark, sample_dir, name):
    scans = [s for s in scanned_schemas(getattr(jobs, name)(spark, sample_dir)) if "ledger_id" in s and ("properties" in s or "snapshot_at" in s)]
    assert len(scans) == 1
