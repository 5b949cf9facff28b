"""Ready-to-run jobs: each reads a tables folder and returns one report as a DataFrame.

A tables folder holds `landed_pages`, `category_groups`, `pay_months`, `ledger_settings`,
`spending_caps` and `debts` as Parquet. Every job takes `(spark, tables_dir)` plus optional
parameters and never collects rows to the driver. Jobs that write tables
(views, refresh, merge, streams, the typed ledger, the quarantine report) run those writes
when called and return the stored result.

The reporting date ("today") is a parameter. When it is not passed, the session setting
`ledgerspark.as_of` (an ISO date) is used; jobs that need a date fail when neither is given.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.joins import bounded_broadcast
from ledgerspark.operators import (
    breakdowns,
    cashflow,
    changes,
    comparisons,
    corrections,
    dimensions,
    forecasts,
    formatting,
    goals,
    installments,
    pages,
    periods,
    quality,
    restatements,
    selections,
    suggestions,
    wealth,
)
from ledgerspark.plans import ledger_store, views
from ledgerspark.sources import reports, tables
from ledgerspark.sources.folders import stored_step
from ledgerspark.session import workspace_dir
from ledgerspark.streaming import ledger_stream
from ledgerspark.vocabulary import ESSENTIALS_GROUP, MAX_REMAINING_INSTALLMENTS, MONTH_NAMES

AS_OF_SETTING = "ledgerspark.as_of"


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    if as_of is None:
        as_of = spark.conf.get(AS_OF_SETTING, None)
    if not as_of:
        raise ValueError(f"pass a reporting date or set {AS_OF_SETTING}")
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of


def end_of_day(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(23, 59, 59, 999999), tzinfo=dt.timezone.utc)


# ---- shared inputs -------------------------------------------------------------------------

def lookups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Taxonomy and calendar, broadcast after their size is checked."""
    taxonomy = bounded_broadcast(tables.read_taxonomy(spark, tables_dir))
    calendar = bounded_broadcast(tables.read_calendar(spark, tables_dir))
    return taxonomy, calendar


def flat_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row flattened (fetch columns, flat texts, stored amount)."""
    return pages.flatten_pages(tables.read_landed_pages(spark, tables_dir))


def ledger_of(spark: SparkSession, tables_dir: str, landed: DataFrame | None = None) -> DataFrame:
    """The typed ledger built from the landed pages (or from `landed`, when given)."""
    taxonomy, calendar = lookups(spark, tables_dir)
    if landed is None:
        landed = tables.read_landed_pages(spark, tables_dir)
    return pages.build_ledger(landed, taxonomy, calendar)


def params_of(spark: SparkSession, tables_dir: str, every_ledger: bool = True) -> DataFrame:
    """Per-ledger parameters. With `every_ledger` off, only ledgers found in the parameter
    tables get a row (enough for consumers that left-join from ledger rows and apply the
    defaults themselves), which spares a pass over the landed pages."""
    settings = tables.read_ledger_settings(spark, tables_dir)
    ids = tables.read_landed_pages(spark, tables_dir) if every_ledger else settings
    return dimensions.load_dimensions(
        ids.select("ledger_id"),
        tables.read_ledger_settings(spark, tables_dir),
        tables.read_spending_caps(spark, tables_dir),
        tables.read_debts(spark, tables_dir),
    )


# ---- ingest --------------------------------------------------------------------------------

def ingest_ledger(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the current typed ledger (one row per live page), write it as a table and
    return the stored table. Default location: the workspace, keyed by the input folder."""
    path = out_path or os.path.join(_state_dir(spark, "tables", tables_dir), "ledger")
    return reports.write_report(ledger_of(spark, tables_dir), path, sort_by=["ledger_id"])


def ledger_as_of(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """The ledger as it stood after the fetches up to `cutoff` (default: end of the reporting day)."""
    if cutoff is None:
        cutoff = end_of_day(resolve_as_of(spark))
    landed = tables.read_landed_pages(spark, tables_dir).filter(F.col("snapshot_at") <= F.lit(cutoff))
    return ledger_of(spark, tables_dir, landed)


def flatten_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row as flat text columns and the stored amount."""
    return flat_pages(spark, tables_dir).select(
        "ledger_id", "page_id", "snapshot_at", "last_edited_time", "archived", *pages.FLAT_COLUMNS
    )


def normalize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with the stored amount and its sign-flipped amount."""
    return pages.normalize_amounts(flat_pages(spark, tables_dir)).select(
        "ledger_id", "page_id", "snapshot_at", "last_edited_time", "stored_amount", "amount"
    )


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text of the landed pages with its calendar date."""
    return pages.parse_dates(flat_pages(spark, tables_dir))


def classify_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category label users typed with its expense group."""
    taxonomy, _ = lookups(spark, tables_dir)
    return dimensions.classify_categories(flat_pages(spark, tables_dir), taxonomy)


def attach_month_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment-month label with its calendar position."""
    _, calendar = lookups(spark, tables_dir)
    return dimensions.attach_month_order(flat_pages(spark, tables_dir), calendar)


def load_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ledger parameters with defaults."""
    return params_of(spark, tables_dir)


# ---- selections ----------------------------------------------------------------------------

def filter_month(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Ledger rows of payment month `month` (exact label); every row when None."""
    return selections.filter_month(ledger_of(spark, tables_dir), month)


def real_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows counted as spending in cash flow."""
    return selections.real_expenses(ledger_of(spark, tables_dir))


def real_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows counted as income in cash flow (refunds included)."""
    return selections.real_income(ledger_of(spark, tables_dir))


def investment_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of investment categories, either sign."""
    return selections.investment_flows(ledger_of(spark, tables_dir))


def gross_inflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflows for the history view (only the exact card-bill label excluded)."""
    return selections.gross_inflows(ledger_of(spark, tables_dir))


def gross_outflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outflows for the history view, with abs_amount."""
    return selections.gross_outflows(ledger_of(spark, tables_dir))


def analysis_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outflows for cost analysis, with abs_amount."""
    return selections.analysis_expenses(ledger_of(spark, tables_dir))


def third_party_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-analysis outflows paid to third parties."""
    analysis = stored_step(selections.analysis_expenses(ledger_of(spark, tables_dir)), "third_party_expenses")
    return selections.third_party_expenses(analysis, params_of(spark, tables_dir, every_ledger=False))


def asset_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-income and yield rows with their effect on the asset balance."""
    return selections.asset_impact(ledger_of(spark, tables_dir))


def liability_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outflows that pay the house or the land debt."""
    return selections.liability_payments(ledger_of(spark, tables_dir))


# ---- cash flow -----------------------------------------------------------------------------

def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending, income and net investment per ledger and known month."""
    return cashflow.monthly_totals(ledger_of(spark, tables_dir))


def cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger-month's invested amount, total income, free cash and savings rate."""
    return cashflow.cash_flow(cashflow.monthly_totals(ledger_of(spark, tables_dir)))


def ledger_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger's year as one period: totals, savings rate and months in deficit."""
    return cashflow.ledger_year_summary(cash_flow(spark, tables_dir))


def cash_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leftover, invested and spent amounts per month, with shares."""
    return cashflow.cash_allocation(cash_flow(spark, tables_dir))


def net_invested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net amount invested per month, negative in months of net redemption."""
    return cashflow.net_invested(monthly_totals(spark, tables_dir))


def spend_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash-flow spending per ledger, month and bank."""
    return cashflow.spend_by_bank(real_expenses(spark, tables_dir))


def expense_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending rows per ledger-month, numbered chronologically."""
    rows = real_expenses(spark, tables_dir).select(*cashflow.STATEMENT_ROWS)
    return cashflow.statement(stored_step(rows, "expense_statement"))


def investment_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investment rows per ledger-month, numbered chronologically."""
    rows = investment_flows(spark, tables_dir).select(*cashflow.STATEMENT_ROWS)
    return cashflow.statement(stored_step(rows, "investment_statement"))


# ---- periods -------------------------------------------------------------------------------

def available_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payment months present in each ledger."""
    return periods.available_months(ledger_of(spark, tables_dir))


def default_month(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each ledger's reporting month for `as_of`."""
    return periods.default_month(available_months(spark, tables_dir), resolve_as_of(spark, as_of))


def evaluation_month(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each ledger's goal-evaluation month for `as_of`."""
    return periods.evaluation_month(available_months(spark, tables_dir), resolve_as_of(spark, as_of))


# ---- breakdowns ----------------------------------------------------------------------------

def monthly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed balance per payment-month label, calendar order, unknown labels last."""
    return breakdowns.monthly_balance(ledger_of(spark, tables_dir))


def income_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross inflows by category and by category and description."""
    return breakdowns.income_tree(gross_inflows(spark, tables_dir))


def outflow_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross outflows by group and by group and category."""
    return breakdowns.outflow_tree(gross_outflows(spark, tables_dir))


def spend_by_month_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-analysis spending per month label and group."""
    return breakdowns.spend_by_month_group(analysis_expenses(spark, tables_dir))


def spend_drilldown(
    spark: SparkSession, tables_dir: str, group: str = ESSENTIALS_GROUP, month: str | None = None
) -> DataFrame:
    """One group's cost-analysis spending by category and title, one month or all."""
    return breakdowns.spend_drilldown(analysis_expenses(spark, tables_dir), group, month)


def expense_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups with cost-analysis spending per ledger, in sorted order."""
    return breakdowns.expense_groups(analysis_expenses(spark, tables_dir))


def top_payees(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k payees with the most third-party spending per ledger."""
    params = params_of(spark, tables_dir, every_ledger=False)
    return breakdowns.top_payees(analysis_expenses(spark, tables_dir), params, k)


def payee_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third-party spending per payee and month with the payee's running total."""
    params = params_of(spark, tables_dir, every_ledger=False)
    return breakdowns.payee_trend(analysis_expenses(spark, tables_dir), params)


def recurring_payees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third-party payees charged in most of a ledger's months, with their typical monthly amount."""
    columns = ["ledger_id", "payee", "category", "amount", "pay_month", "month_no"]
    ledger = stored_step(ledger_of(spark, tables_dir).select(*columns), "recurring_payees")
    return breakdowns.recurring_payees(
        selections.analysis_expenses(ledger), periods.available_months(ledger),
        params_of(spark, tables_dir, every_ledger=False),
    )


# ---- installments --------------------------------------------------------------------------

def parse_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with a valid 'k/n' installment label and its numbers."""
    return installments.parse_installments(ledger_of(spark, tables_dir))


def expand_installments(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
    max_remaining: int | None = MAX_REMAINING_INSTALLMENTS,
) -> DataFrame:
    """One row per remaining installment, projected from `as_of`'s month."""
    return installments.expand_installments(
        parse_installments(spark, tables_dir), resolve_as_of(spark, as_of), max_remaining
    )


def monthly_installments(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
    max_remaining: int | None = MAX_REMAINING_INSTALLMENTS,
) -> DataFrame:
    """Each open purchase's projected cost per calendar month."""
    return installments.monthly_installments(
        parse_installments(spark, tables_dir), resolve_as_of(spark, as_of), max_remaining
    )


def projected_cost(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
    max_remaining: int | None = MAX_REMAINING_INSTALLMENTS,
) -> DataFrame:
    """Projected installment cost per ledger and calendar month."""
    return installments.projected_cost(monthly_installments(spark, tables_dir, as_of, max_remaining))


def projected_months(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
    max_remaining: int | None = MAX_REMAINING_INSTALLMENTS,
) -> DataFrame:
    """Projected months per ledger in order of first occurrence."""
    return installments.projected_months(monthly_installments(spark, tables_dir, as_of, max_remaining))


def open_installment_commitment(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """What each ledger still owes on open installment purchases and when the last one ends."""
    return installments.open_installment_commitment(ledger_of(spark, tables_dir), resolve_as_of(spark, as_of))


def installment_detail(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, month: str | None = None,
    max_remaining: int | None = MAX_REMAINING_INSTALLMENTS,
) -> DataFrame:
    """Installments due in `month` (default: the reporting date's month), largest first."""
    day = resolve_as_of(spark, as_of)
    month = month or MONTH_NAMES[day.month - 1]
    due = installments.due_in(expand_installments(spark, tables_dir, day, max_remaining), month)
    return installments.installment_detail(stored_step(due, "installment_detail"))


def installment_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each installment purchase as one row: what was entered, what is missing and what is still owed."""
    return installments.installment_purchases(stored_step(parse_installments(spark, tables_dir), "installment_purchases"))


# ---- goals ---------------------------------------------------------------------------------

def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals with the spending of each capped group."""
    return cashflow.monthly_totals(ledger_of(spark, tables_dir), with_groups=True)


def budget_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cap and actual spending per ledger, available month and capped group."""
    return goals.budget_actuals(group_totals(spark, tables_dir), params_of(spark, tables_dir, every_ledger=False))


def investment_goal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net investment against the ledger's target."""
    return goals.investment_goal(monthly_totals(spark, tables_dir), params_of(spark, tables_dir, every_ledger=False))


def budget_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room under and overrun above each monthly cap."""
    return goals.budget_variance(budget_actuals(spark, tables_dir))


def budget_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cap, unused-room and overrun segments per capped group and month."""
    return goals.budget_segments(budget_variance(spark, tables_dir))


def monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash flow, investment goal and cap overruns per ledger-month."""
    return goals.monthly_scorecard(group_totals(spark, tables_dir), params_of(spark, tables_dir, every_ledger=False))


# ---- wealth --------------------------------------------------------------------------------

def ledger_wealth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening balance, asset growth, debts and payments of every ledger, from one pass over the landed pages."""
    # Deleted pages stay, so that a ledger whose pages are all deleted keeps its row.
    current = pages.normalize_amounts(pages.latest_versions(flat_pages(spark, tables_dir)))
    return wealth.ledger_wealth(current, params_of(spark, tables_dir, every_ledger=False))


def asset_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening balance plus the year's fixed-income movements."""
    return wealth.asset_balance(ledger_wealth(spark, tables_dir))


def net_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset balance minus the configured house and land debts."""
    return wealth.net_worth(ledger_wealth(spark, tables_dir))


def liability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured debt, amount paid and remainder per liability."""
    return wealth.liability_summary(ledger_wealth(spark, tables_dir))


def liability_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount paid per liability and payment month."""
    return wealth.liability_by_month(liability_payments(spark, tables_dir))


def asset_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly asset impact, running total and balance."""
    return wealth.asset_running_balance(
        asset_impact(spark, tables_dir), params_of(spark, tables_dir, every_ledger=False)
    )


# ---- comparisons and corrections -----------------------------------------------------------

def owner_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net worth and savings rate of every household and ledger year."""
    columns = ["ledger_id", "category", "amount", "pay_month", "month_no", "macro_group"]
    ledger = stored_step(ledger_of(spark, tables_dir).select(*columns), "owner_history")
    params = params_of(spark, tables_dir, every_ledger=False)
    return comparisons.owner_history(
        tables.read_ledger_households(spark, tables_dir), tables.read_ledger_settings(spark, tables_dir),
        cashflow.monthly_totals(ledger),
        wealth.net_worth(wealth.ledger_wealth(ledger, params)),
    )


def compare_with_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger's split of spending over the capped groups beside all ledgers of its year."""
    columns = ["ledger_id", "macro_group", "amount"]
    expenses = stored_step(real_expenses(spark, tables_dir).select(*columns), "compare_with_peers")
    return comparisons.compare_with_peers(expenses, tables.read_ledger_settings(spark, tables_dir))


def restated_months(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Months whose cash-flow figures changed since the fetches up to `cutoff` (default: end of the reporting day)."""
    if cutoff is None:
        cutoff = end_of_day(resolve_as_of(spark))
    landed = tables.read_landed_pages(spark, tables_dir)
    return restatements.restated_months(landed, *lookups(spark, tables_dir), cutoff)


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A taxonomy category for every transaction whose label is not in the taxonomy."""
    taxonomy, _ = lookups(spark, tables_dir)
    columns = ["ledger_id", "txn_id", "category", "payee"]
    ledger = stored_step(ledger_of(spark, tables_dir).select(*columns), "suggest_categories")
    return suggestions.suggest_categories(ledger, taxonomy)


def year_end_carryover(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Balance and debts that each household carries from every finished year into the next."""
    return comparisons.year_end_carryover(
        tables.read_ledger_households(spark, tables_dir), tables.read_ledger_settings(spark, tables_dir),
        ledger_wealth(spark, tables_dir), resolve_as_of(spark, as_of),
    )


def forecast_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger's monthly spending as forecast from the months before, beside the actual figures."""
    return forecasts.forecast_spending(monthly_totals(spark, tables_dir))


def unusual_amounts(spark: SparkSession, tables_dir: str, factor: int = 50) -> DataFrame:
    """Entries far above what the ledger usually books in their category, mostly typing errors."""
    columns = ["ledger_id", "txn_id", "txn_date", "title", "category", "amount"]
    return corrections.unusual_amounts(stored_step(ledger_of(spark, tables_dir).select(*columns), "unusual_amounts"), factor)


def repeated_entries(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Transactions that were probably entered twice."""
    return corrections.repeated_entries(ledger_of(spark, tables_dir), days)


# ---- rendering -----------------------------------------------------------------------------

def localize_report(spark: SparkSession, tables_dir: str, with_currency: bool = False) -> DataFrame:
    """Cash flow rendered as Brazilian money and percentage text."""
    return formatting.localize_report(cash_flow(spark, tables_dir), with_currency)


def variance_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investment-goal and cap results worded as the dashboard states them."""
    return formatting.variance_labels(group_totals(spark, tables_dir), params_of(spark, tables_dir, every_ledger=False))


# ---- fetch bookkeeping and quality ---------------------------------------------------------

def check_snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every fetch landed all its API responses."""
    return changes.check_snapshot_completeness(tables.read_landed_pages(spark, tables_dir))


def page_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page version as insert, update or delete, in version order."""
    return changes.page_change_feed(tables.read_landed_pages(spark, tables_dir))


def validate_landed_pages(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the quarantine report of landed rows breaking an ingest expectation and return it.
    Flagged rows still go through ingest. Default location: the workspace."""
    taxonomy, calendar = lookups(spark, tables_dir)
    landed = tables.read_landed_pages(spark, tables_dir)
    flat = pages.flatten_pages(landed.withColumn("number_missing", quality.number_missing()), keep=["number_missing"])
    path = out_path or os.path.join(_state_dir(spark, "tables", tables_dir), "quarantine")
    return reports.write_report(quality.validate_landed_pages(flat, taxonomy, calendar), path, sort_by=["ledger_id"])


def ledger_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, current rows that needed a default or fallback."""
    taxonomy, _ = lookups(spark, tables_dir)
    landed = tables.read_landed_pages(spark, tables_dir)
    return quality.ledger_quality_summary(landed, ledger_of(spark, tables_dir, landed), taxonomy)



# ---- report sink ---------------------------------------------------------------------------

def write_report(
    spark: SparkSession, tables_dir: str, path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the cash-flow report to `path` (default: the workspace) and read it back."""
    path = path or os.path.join(_state_dir(spark, "reports", tables_dir), f"cash_flow_{fmt}")
    return reports.write_report(cash_flow(spark, tables_dir), path, fmt, sort_by=["ledger_id"])


# ---- views and the scheduled refresh -------------------------------------------------------

def _reports_dir(spark: SparkSession, reports_dir: str | None, job: str, tables_dir: str) -> str:
    """The folder a job writes its tables to: `reports_dir`, else a workspace folder of its
    own per input folder, so one job's run never rewrites files another job's result reads."""
    return reports_dir or os.path.join(_state_dir(spark, "reports", tables_dir), job)


def _stored_ledger(spark: SparkSession, tables_dir: str, reports_dir: str) -> DataFrame:
    taxonomy, calendar = lookups(spark, tables_dir)
    return views.stored_ledger(tables.read_landed_pages(spark, tables_dir), taxonomy, calendar, reports_dir)


def health_view(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, reports_dir: str | None = None
) -> DataFrame:
    """Reporting month's cash flow of every ledger; writes the health view's tables."""
    out = _reports_dir(spark, reports_dir, "health_view", tables_dir)
    return views.health_view(_stored_ledger(spark, tables_dir, out), resolve_as_of(spark, as_of), out)


def history_view(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Monthly balances of every ledger; writes the inflow and outflow trees."""
    out = _reports_dir(spark, reports_dir, "history_view", tables_dir)
    return views.history_view(_stored_ledger(spark, tables_dir, out), out)


def cost_view(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Cost-analysis spending of every ledger; writes payees, groups and drilldowns."""
    out = _reports_dir(spark, reports_dir, "cost_view", tables_dir)
    return views.cost_view(_stored_ledger(spark, tables_dir, out), params_of(spark, tables_dir), out)


def projection_view(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, reports_dir: str | None = None
) -> DataFrame:
    """Projected installment cost of every ledger; writes the schedule and details."""
    out = _reports_dir(spark, reports_dir, "projection_view", tables_dir)
    return views.projection_view(_stored_ledger(spark, tables_dir, out), resolve_as_of(spark, as_of), out)


def goals_view(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, reports_dir: str | None = None
) -> DataFrame:
    """Evaluation month's investment result of every ledger; writes cap variance tables."""
    out = _reports_dir(spark, reports_dir, "goals_view", tables_dir)
    return views.goals_view(
        _stored_ledger(spark, tables_dir, out), params_of(spark, tables_dir), resolve_as_of(spark, as_of), out
    )


def wealth_view(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Asset balance and net worth of every ledger; writes debts and the balance's evolution."""
    out = _reports_dir(spark, reports_dir, "wealth_view", tables_dir)
    return views.wealth_view(_stored_ledger(spark, tables_dir, out), params_of(spark, tables_dir), out)


def refresh_dashboard(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, reports_dir: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Scheduled rebuild of the ledger and all views; one headline row per ledger.

    With `incremental`, landed files not seen by earlier runs are merged into the maintained
    ledger store (the streaming job, run until caught up) and the views start from the store,
    so a run costs the new fetches rather than the whole history.
    """
    taxonomy, calendar = lookups(spark, tables_dir)
    ledger = stream_ledger_updates(spark, tables_dir) if incremental else None
    return views.refresh_dashboard(
        tables.read_landed_pages(spark, tables_dir), taxonomy, calendar,
        tables.read_ledger_settings(spark, tables_dir), tables.read_spending_caps(spark, tables_dir),
        tables.read_debts(spark, tables_dir), resolve_as_of(spark, as_of),
        _reports_dir(spark, reports_dir, "dashboard", tables_dir), ledger=ledger,
    )


# ---- incremental ledger: merge and streams -------------------------------------------------

# Layout version of the folders jobs keep in the workspace; a change of stored columns bumps
# it, so a rerun never resumes from state written in an older layout.
STATE_LAYOUT = 3


def _state_dir(spark: SparkSession, kind: str, tables_dir: str) -> str:
    """A folder in the shared workspace owned by one job over one input folder, so reruns
    resume their own state and different inputs never mix."""
    key = hashlib.sha1(f"{STATE_LAYOUT}:{os.path.abspath(tables_dir)}".encode()).hexdigest()[:16]
    return os.path.join(workspace_dir(spark), kind, key)


def merge_snapshot_into_ledger(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None, store_root: str | None = None
) -> DataFrame:
    """Build the stored ledger from fetches up to `cutoff`, then upsert the later fetches in
    place; the result equals a full rebuild. Default cutoff: end of the reporting day."""
    if cutoff is None:
        cutoff = end_of_day(resolve_as_of(spark))
    root = store_root or _state_dir(spark, "merged_ledger", tables_dir)
    taxonomy, calendar = lookups(spark, tables_dir)
    landed = tables.read_landed_pages(spark, tables_dir)
    stamp = F.lit(cutoff)
    ledger_store.create_store(landed.filter(F.col("snapshot_at") <= stamp), taxonomy, calendar, root)
    ledger_store.merge_into_store(landed.filter(F.col("snapshot_at") > stamp), taxonomy, calendar, root)
    return ledger_store.read_ledger(spark, root)


def stream_ledger_updates(
    spark: SparkSession, tables_dir: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the stored ledger current from the landed pages read as a stream."""
    source = tables.table_path(tables_dir, "landed_pages") + "*"
    root = ledger_stream.current_generation(spark, source, state_root or _state_dir(spark, "ledger_stream", tables_dir))
    taxonomy, calendar = lookups(spark, tables_dir)
    return ledger_stream.stream_ledger_updates(
        spark, source, taxonomy, calendar,
        os.path.join(root, "store"), os.path.join(root, "checkpoint"),
        max_files_per_trigger=max_files_per_trigger,
    )


def stream_cash_flow(
    spark: SparkSession, tables_dir: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every ledger-month's cash flow current from the landed pages read as a stream."""
    source = tables.table_path(tables_dir, "landed_pages") + "*"
    root = ledger_stream.current_generation(spark, source, state_root or _state_dir(spark, "cash_flow_stream", tables_dir))
    taxonomy, calendar = lookups(spark, tables_dir)
    return ledger_stream.stream_cash_flow(
        spark, source, taxonomy, calendar,
        os.path.join(root, "store"), os.path.join(root, "cash_flow"), os.path.join(root, "checkpoint"),
        max_files_per_trigger=max_files_per_trigger,
    )
