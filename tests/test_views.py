"""The views and the refresh write their supporting tables, consistent with the headline."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.sources.reports import read_report

AS_OF = "2026-11-15"


@pytest.fixture(scope="module")
def refreshed(spark, sample_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("dashboard"))
    headline = jobs.refresh_dashboard(spark, sample_dir, AS_OF, out).collect()
    return out, headline


def table(spark, out, *parts):
    return read_report(spark, os.path.join(out, *parts))


def test_refresh_writes_every_table(spark, refreshed):
    out, headline = refreshed
    for parts in [("fetches", "completeness"), ("fetches", "incomplete"), ("ledger",), ("ledger_params",),
                  ("health", "monthly_totals"), ("health", "cash_allocation"), ("health", "net_invested"),
                  ("health", "spend_by_bank"), ("health", "expense_statement"), ("health", "investment_statement"),
                  ("history", "income_tree"), ("history", "outflow_tree"), ("cost", "top_payees"),
                  ("cost", "expense_groups"), ("cost", "drilldown"), ("projection", "schedule"),
                  ("projection", "projected_months"), ("projection", "details"), ("projection", "skipped_labels"),
                  ("goals", "budget_variance"), ("goals", "budget_segments"), ("goals", "variance_labels"),
                  ("wealth", "liability_summary"), ("wealth", "liability_by_month"), ("wealth", "asset_running_balance")]:
        assert os.path.isdir(os.path.join(out, *parts)), parts
    for view in ["health", "history", "cost", "projection", "goals", "wealth"]:
        assert table(spark, out, view, "headline").count() > 0, view
    assert len(headline) == table(spark, out, "ledger").select("ledger_id").distinct().count()


def test_health_tables_cover_the_reporting_month(spark, refreshed):
    out, _ = refreshed
    health = table(spark, out, "health", "headline")
    assert table(spark, out, "health", "cash_allocation").count() == 3 * health.count()
    months = health.select("ledger_id", "month_no")
    for name in ["spend_by_bank", "expense_statement", "investment_statement", "net_invested"]:
        rows = table(spark, out, "health", name)
        assert rows.join(months, ["ledger_id", "month_no"], "left_anti").count() == 0, name


def test_goal_tables_cover_the_evaluation_month(spark, refreshed):
    out, _ = refreshed
    goal = table(spark, out, "goals", "headline")
    variance = table(spark, out, "goals", "budget_variance")
    assert variance.count() == 3 * goal.count()
    assert table(spark, out, "goals", "budget_segments").count() == 3 * variance.count()
    assert table(spark, out, "goals", "variance_labels").count() == variance.count() + goal.count()


def test_fetch_reports(spark, refreshed):
    out, _ = refreshed
    completeness = table(spark, out, "fetches", "completeness")
    incomplete = table(spark, out, "fetches", "incomplete")
    assert incomplete.count() == completeness.filter(~F.col("complete")).count()


def test_wealth_tables(spark, refreshed):
    out, _ = refreshed
    params = table(spark, out, "ledger_params")
    assert table(spark, out, "wealth", "liability_summary").count() == 2 * params.count()
    assert table(spark, out, "wealth", "headline").count() == params.count()
