"""Invariants that tie the reports together, checked over a whole sample folder."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators import cashflow, pages
from ledgerspark.sources import tables


@pytest.fixture(scope="module")
def flow(spark, sample_dir):
    return {(r.ledger_id, r.month_no): r for r in jobs.cash_flow(spark, sample_dir).collect()}


def test_bank_spending_sums_to_monthly_spend(spark, sample_dir, flow):
    sums = defaultdict(Decimal)
    for r in jobs.spend_by_bank(spark, sample_dir).collect():
        sums[(r.ledger_id, r.month_no)] += r.spend
    for key, row in flow.items():
        assert sums.get(key, Decimal(0)) == row.spend


def test_free_cash_identity(flow):
    for row in flow.values():
        assert row.free_cash == row.income + row.net_inv - row.spend
        assert row.saved == row.free_cash + row.invested


@pytest.mark.parametrize("job,parent,child,level", [
    ("income_tree", "category", "description", "category"),
    ("outflow_tree", "macro_group", "category", "group"),
])
def test_tree_parents_equal_children(spark, sample_dir, job, parent, child, level):
    parents, children = {}, defaultdict(Decimal)
    for r in getattr(jobs, job)(spark, sample_dir).collect():
        if r.level == level:
            parents[(r.ledger_id, r[parent])] = r.total
        else:
            children[(r.ledger_id, r[parent])] += r.total
    assert parents == dict(children)


def test_running_balance_ends_at_asset_balance(spark, sample_dir):
    last = {}
    for r in jobs.asset_running_balance(spark, sample_dir).collect():
        if r.ledger_id not in last or r.position > last[r.ledger_id].position:
            last[r.ledger_id] = r
    balances = {r.ledger_id: r for r in jobs.asset_balance(spark, sample_dir).collect()}
    for ledger_id, row in balances.items():
        if ledger_id in last:
            assert last[ledger_id].balance == row.balance
        else:
            assert row.balance == row.opening


def test_expansion_row_count(spark, sample_dir):
    parsed = jobs.parse_installments(spark, sample_dir).collect()
    expected = sum(max(r.inst_total - r.inst_no + 1, 0) for r in parsed if r.inst_total - r.inst_no + 1 <= 1200)
    assert jobs.expand_installments(spark, sample_dir).count() == expected


def test_budget_segments_add_up(spark, sample_dir):
    segments = defaultdict(dict)
    for r in jobs.budget_segments(spark, sample_dir).collect():
        segments[(r.ledger_id, r.month_no, r.macro_group)][r.segment] = r.value
    variance = {(r.ledger_id, r.month_no, r.macro_group): r for r in jobs.budget_variance(spark, sample_dir).collect()}
    for key, parts in segments.items():
        row = variance[key]
        assert parts["Gasto dentro da meta"] + parts["Estouro"] == row.actual
        if row.within:
            assert parts["Gasto dentro da meta"] + parts["Folga (Disponível)"] == row.cap


def test_statement_positions_are_dense(spark, sample_dir):
    positions = defaultdict(list)
    for r in jobs.expense_statement(spark, sample_dir).collect():
        positions[(r.ledger_id, r.month_no)].append(r.position)
    for values in positions.values():
        assert sorted(values) == list(range(1, len(values) + 1))


def test_other_ledgers_do_not_change_a_ledgers_results(spark, sample_dir):
    landed = tables.read_landed_pages(spark, sample_dir)
    taxonomy = tables.read_taxonomy(spark, sample_dir)
    calendar = tables.read_calendar(spark, sample_dir)
    one = landed.select("ledger_id").distinct().orderBy("ledger_id").first()[0]
    alone = cashflow.cash_flow(cashflow.monthly_totals(
        pages.build_ledger(landed.filter(F.col("ledger_id") == one), taxonomy, calendar)))
    together = cashflow.cash_flow(cashflow.monthly_totals(pages.build_ledger(landed, taxonomy, calendar)))
    key = lambda r: r.month_no
    assert sorted(alone.collect(), key=key) == sorted(together.filter(F.col("ledger_id") == one).collect(), key=key)
