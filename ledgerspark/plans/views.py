"""The dashboard's six views and the scheduled refresh, as batch pipelines over all ledgers.

Each view returns its headline table and writes its supporting tables under
`<reports_dir>/<view>/<table>` (Parquet, a new version on every run, so a rerun after a stop
replaces output instead of appending). The refresh writes the typed ledger once and reads
it back, so every view starts from the stored ledger rather than repeating the
version-collapsing shuffle over the landed pages.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators import (
    breakdowns,
    cashflow,
    changes,
    dimensions,
    formatting,
    goals,
    installments,
    pages,
    periods,
    selections,
    wealth,
)
from ledgerspark.sources.reports import write_report
from ledgerspark.vocabulary import MAX_REMAINING_INSTALLMENTS

MONTH_KEY = ["ledger_id", "pay_month", "month_no"]


def stored_ledger(landed: DataFrame, taxonomy: DataFrame, calendar: DataFrame, reports_dir: str) -> DataFrame:
    """Build the typed ledger, write it under `reports_dir/ledger` and read it back.

    Every view then starts from the stored table: the version-collapsing shuffle runs once,
    and lineage is cut, so a lost executor recomputes from the stored files.
    """
    path = os.path.join(reports_dir, "ledger")
    return write_report(pages.build_ledger(landed, taxonomy, calendar), path, sort_by=["ledger_id"])


def _write(df: DataFrame, reports_dir: str, view: str, table: str) -> DataFrame:
    """Write a view's table; tables derived from it continue from the stored copy returned."""
    return write_report(df, os.path.join(reports_dir, view, table), sort_by=["ledger_id"])


def stored_totals(ledger: DataFrame, reports_dir: str) -> DataFrame:
    """Monthly totals with the capped groups' spending, written once; the health and goals views
    both start from them."""
    return _write(cashflow.monthly_totals(ledger, with_groups=True), reports_dir, "health", "monthly_totals")


def _months(totals: DataFrame) -> DataFrame:
    """Available months: monthly totals hold exactly one row per ledger and known month."""
    return totals.select(*MONTH_KEY)


def _at_month(df: DataFrame, month: DataFrame) -> DataFrame:
    """Rows of `df` at each ledger's chosen month."""
    chosen = month.select("ledger_id", "month_no")
    return df.join(chosen, ["ledger_id", "month_no"], "left_semi").select(*df.columns)


def health_view(ledger: DataFrame, as_of: dt.date, reports_dir: str, totals: DataFrame | None = None) -> DataFrame:
    """Reporting month's cash flow; writes monthly totals, the month's allocation, net
    invested, bank spending and statements."""
    totals = totals if totals is not None else stored_totals(ledger, reports_dir)
    month = periods.default_month(_months(totals), as_of)
    flow = cashflow.cash_flow(totals)
    expenses = selections.real_expenses(ledger)
    _write(_at_month(cashflow.cash_allocation(flow), month), reports_dir, "health", "cash_allocation")
    _write(_at_month(cashflow.net_invested(totals), month), reports_dir, "health", "net_invested")
    _write(_at_month(cashflow.spend_by_bank(expenses), month), reports_dir, "health", "spend_by_bank")
    # The month's rows alone are numbered.
    _write(cashflow.statement(_at_month(expenses, month)), reports_dir, "health", "expense_statement")
    _write(
        cashflow.statement(_at_month(selections.investment_flows(ledger), month)),
        reports_dir, "health", "investment_statement",
    )
    return _at_month(flow, month)


def history_view(ledger: DataFrame, reports_dir: str) -> DataFrame:
    """Each payment month's balance; writes the inflow and outflow trees."""
    _write(breakdowns.income_tree(selections.gross_inflows(ledger)), reports_dir, "history", "income_tree")
    _write(breakdowns.outflow_tree(selections.gross_outflows(ledger)), reports_dir, "history", "outflow_tree")
    return breakdowns.monthly_balance(ledger)


def cost_view(ledger: DataFrame, params: DataFrame, reports_dir: str, k: int = 10) -> DataFrame:
    """Cost-analysis spending per month and group; writes top payees, groups and drilldowns.

    The drilldown table holds every group's drilldown over all months, one grouping-sets
    aggregation with the group in every set.
    """
    analysis = selections.analysis_expenses(ledger)
    _write(breakdowns.top_payees(analysis, params, k), reports_dir, "cost", "top_payees")
    _write(breakdowns.expense_groups(analysis), reports_dir, "cost", "expense_groups")
    _write(breakdowns.spend_drilldown_all_groups(analysis), reports_dir, "cost", "drilldown")
    return breakdowns.spend_by_month_group(analysis)


def projection_view(
    ledger: DataFrame, as_of: dt.date, reports_dir: str, max_remaining: int = MAX_REMAINING_INSTALLMENTS
) -> DataFrame:
    """Projected cost per month; writes the schedule, projected months, per-month details and
    the labels skipped as too long."""
    parsed = installments.parse_installments(ledger)
    _write(installments.expand_installments(parsed, as_of, max_remaining), reports_dir, "projection", "schedule")
    monthly = installments.monthly_installments(parsed, as_of, max_remaining)
    _write(installments.projected_months(monthly), reports_dir, "projection", "projected_months")
    _write(installments.installment_details(parsed, as_of, max_remaining), reports_dir, "projection", "details")
    _write(installments.long_installments(parsed, max_remaining), reports_dir, "projection", "skipped_labels")
    return installments.projected_cost(monthly)


def goals_view(
    ledger: DataFrame, params: DataFrame, as_of: dt.date, reports_dir: str, totals: DataFrame | None = None
) -> DataFrame:
    """Evaluation month's investment result; writes cap variance, segments and labels."""
    totals = totals if totals is not None else stored_totals(ledger, reports_dir)
    chosen = _at_month(totals, periods.evaluation_month(_months(totals), as_of))
    variance = _write(
        goals.budget_variance(goals.budget_actuals(chosen, params)), reports_dir, "goals", "budget_variance"
    )
    _write(goals.budget_segments(variance), reports_dir, "goals", "budget_segments")
    _write(formatting.variance_labels(chosen, params), reports_dir, "goals", "variance_labels")
    return goals.investment_goal(chosen, params)


def wealth_view(ledger: DataFrame, params: DataFrame, reports_dir: str) -> DataFrame:
    """Asset balance and net worth; writes liability summary, payments by month and the
    running balance."""
    standing = _write(wealth.ledger_wealth(ledger, params), reports_dir, "wealth", "standing")
    _write(wealth.liability_summary(standing), reports_dir, "wealth", "liability_summary")
    _write(wealth.liability_by_month(selections.liability_payments(ledger)), reports_dir, "wealth", "liability_by_month")
    _write(wealth.asset_running_balance(selections.asset_impact(ledger), params), reports_dir, "wealth", "asset_running_balance")
    return wealth.net_worth(standing)


def refresh_dashboard(
    landed: DataFrame,
    taxonomy: DataFrame,
    calendar: DataFrame,
    settings: DataFrame,
    caps: DataFrame,
    debts: DataFrame,
    as_of: dt.date,
    reports_dir: str,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the ledger and every view's tables; return one headline row per ledger.

    Writes, in order: fetch completeness and the incomplete fetches, the typed ledger, the
    ledger parameters, then the six views. Headline figures are read back from the written
    view tables. With `ledger` given (for example a store kept current incrementally), the
    views start from it instead of collapsing all landed versions again.
    """
    fetches = _write(changes.check_snapshot_completeness(landed), reports_dir, "fetches", "completeness")
    _write(fetches.filter(~F.col("complete")), reports_dir, "fetches", "incomplete")
    if ledger is None:
        ledger = stored_ledger(landed, taxonomy, calendar, reports_dir)
    params = write_report(
        dimensions.load_dimensions(landed.select("ledger_id"), settings, caps, debts), os.path.join(reports_dir, "ledger_params")
    )

    totals = stored_totals(ledger, reports_dir)
    views = {
        "health": health_view(ledger, as_of, reports_dir, totals),
        "history": history_view(ledger, reports_dir),
        "cost": cost_view(ledger, params, reports_dir),
        "projection": projection_view(ledger, as_of, reports_dir),
        "goals": goals_view(ledger, params, as_of, reports_dir, totals),
        "wealth": wealth_view(ledger, params, reports_dir),
    }
    stored = {name: _write(df, reports_dir, name, "headline") for name, df in views.items()}

    ledgers = ledger.select("ledger_id").distinct()
    available = _months(totals)
    report = periods.default_month(available, as_of).select("ledger_id", F.col("pay_month").alias("report_month"))
    evaluation = periods.evaluation_month(available, as_of).select("ledger_id", F.col("pay_month").alias("eval_month"))
    health = stored["health"].select("ledger_id", "income", "spend", "invested", "free_cash", "savings_rate")
    goal = stored["goals"].select("ledger_id", F.col("pct").alias("goal_pct"))
    worth = stored["wealth"].select("ledger_id", "balance", "net_worth")
    return (
        ledgers.join(report, "ledger_id", "left")
        .join(evaluation, "ledger_id", "left")
        .join(health, "ledger_id", "left")
        .join(goal, "ledger_id", "left")
        .join(worth, "ledger_id", "left")
        .select(
            "ledger_id", "report_month", "eval_month", "income", "spend", "invested", "free_cash",
            "savings_rate", "goal_pct", "balance", "net_worth",
        )
    )

