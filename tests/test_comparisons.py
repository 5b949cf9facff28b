"""Comparisons, corrections and suggestions, with hand-worked expected values.

Ledgers, households, payees and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark import jobs, schemas
from ledgerspark.operators import comparisons, periods, suggestions
from ledgerspark.sources.tables import read_taxonomy
from tests.builders import landed_row, properties, write_tables

UTC = dt.timezone.utc
EARLY, LATE = dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 5, 1, tzinfo=UTC)
SETTINGS_TIME = dt.datetime(2026, 1, 1, tzinfo=UTC)


def page(ledger, txn, amount, category="Lazer", month="Janeiro", at=EARLY, **more):
    return landed_row(ledger, txn, properties(amount=amount, category=category, month=month), snapshot_at=at, edited=at, **more)


def test_goal_month_skips_a_gap(spark):
    months = spark.createDataFrame([(1, "Janeiro", 1), (1, "Março", 3)], "ledger_id long, pay_month string, month_no int")
    picked = {d.month: periods.evaluation_month(months, d).collect()[0].pay_month
              for d in (dt.date(2026, 1, 5), dt.date(2026, 2, 5), dt.date(2026, 3, 5))}
    assert picked == {1: "Janeiro", 2: "Janeiro", 3: "Janeiro"}


def test_restated_months(spark, tmp_path):
    rows = [
        page(1, "kept", 10.0), page(1, "edited", 20.0), page(1, "edited", 25.0, at=LATE),
        page(1, "moved", 5.0, month="Fevereiro"), page(1, "moved", 5.0, month="Março", at=LATE),
        page(1, "resent", 7.0, month="Abril"), page(1, "resent", 7.0, month="Abril", at=LATE),
        page(1, "deleted", 3.0, month="Maio"), page(1, "deleted", 3.0, month="Maio", at=LATE, archived=True),
    ]
    tables_dir = write_tables(spark, str(tmp_path), rows)
    changed = jobs.restated_months(spark, tables_dir, dt.datetime(2026, 4, 1, tzinfo=UTC)).collect()
    assert {r.pay_month: (r.spend_reported, r.spend_current) for r in changed} == {
        "Janeiro": (Decimal("30.00"), Decimal("35.00")), "Fevereiro": (Decimal("5.00"), Decimal("0.00")),
        "Maio": (Decimal("3.00"), Decimal("0.00")),
    }
    assert jobs.restated_months(spark, tables_dir, LATE).count() == 0
    assert jobs.restated_months(spark, tables_dir, dt.datetime(2020, 1, 1, tzinfo=UTC)).count() == 0


def test_owner_history(spark, tmp_path):
    # Household 7: two ledgers of 2025 and an empty one of 2026; ledger 4 has no household.
    rows = [page(1, "a", -1000.0, "Remuneração"), page(1, "b", 400.0), page(2, "c", -100.0, "Renda fixa"),
            page(2, "d", 300.0, "Renda fixa", "Março"), page(4, "e", 50.0)]
    settings = [(i, f"db-{i}", "Ana", year, 500.0, 0.0, SETTINGS_TIME) for i, year in ((1, 2025), (2, 2025), (3, 2026), (4, 2026))]
    households = [(1, 7), (2, 7), (3, 7), (4, None), (5, 7)]
    tables_dir = write_tables(spark, str(tmp_path), rows, settings, debts=[(1, "house", "Moradia", 2000.0)], households=households)
    years = {r.ledger_year: tuple(r)[2:] for r in jobs.owner_history(spark, tables_dir).collect()}
    assert years == {
        2025: (2, Decimal("1000.00"), Decimal("400.00"), 60.0, Decimal("-800.00")),
        2026: (1, Decimal("0.00"), Decimal("0.00"), 0.0, Decimal("500.00")),
    }


def test_compare_with_peers(spark):
    essentials, other = "Despesas essenciais", "Outros"
    expenses = spark.createDataFrame(
        [(i, g, Decimal(a)) for i, g, a in [
            (1, essentials, "-1"), (1, other, "-2"), (2, essentials, "-1"), (2, other, "-1"),
            (3, essentials, "-5"), (4, other, "-9"), (5, essentials, "-4"),
        ]], "ledger_id long, macro_group string, amount decimal(18,2)")
    settings = spark.createDataFrame(
        [(i, None, None, 2025 if i < 5 else 2026, None, None, SETTINGS_TIME) for i in range(1, 7)], schemas.LEDGER_SETTINGS)
    rows = comparisons.compare_with_peers(expenses, settings)
    assert rows.count() == 15
    got = {r.ledger_id: (r.share, r.peers, r.peer_median, r.peers_below) for r in rows.where(rows.macro_group == essentials).collect()}
    median = Decimal("41.665")
    assert got == {
        1: (Decimal("33.33"), 4, median, 1), 2: (Decimal("50.00"), 4, median, 2), 3: (Decimal("100.00"), 4, median, 3),
        4: (Decimal("0.00"), 4, median, 0), 5: (Decimal("100.00"), 1, Decimal("100.000"), 0),
    }


def test_suggest_categories(spark):
    rows = [("known-1", "Lazer", "Cine"), ("known-2", "Viagens", "Cine"), ("known-3", "Viagens", "Hotel"),
            ("accent", " educacao ", "Cine"), ("payee", "Filmes", "Cine"), ("none", "Filmes", "N/A"),
            ("empty", "", "Hotel"), ("card", "Pagamento de Cartão X", "Cine")]
    ledger = spark.createDataFrame([(1, *r) for r in rows] + [(2, "other", "Filmes", "Cine")],
                                   "ledger_id long, txn_id string, category string, payee string")
    got = {r.txn_id: (r.suggested_category, r.suggested_group, r.basis)
           for r in suggestions.suggest_categories(ledger, read_taxonomy(spark)).collect()}
    assert got == {
        "accent": ("Educação", "Despesas essenciais", "spelling"), "payee": ("Lazer", "Gastos não essenciais", "payee"),
        "none": (None, None, None), "empty": ("Viagens", "Gastos não essenciais", "payee"), "other": (None, None, None),
    }


@pytest.mark.parametrize("text, plain", [("EDUCAÇÃO", "educacao"), ("educac\u0327a\u0303o ", "educacao"), ("", "")])
def test_plain_label(text, plain):
    assert suggestions.plain_label(text) == plain
