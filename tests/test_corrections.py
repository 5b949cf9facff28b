"""Reports that find mistakes and look ahead, with hand-worked expected values.

Ledgers, households, payees and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark import jobs
from ledgerspark.operators import corrections, forecasts
from tests.builders import landed_row, properties, write_tables

UTC = dt.timezone.utc
SETTINGS_TIME = dt.datetime(2026, 1, 1, tzinfo=UTC)
LEDGER = "ledger_id long, txn_id string, txn_date date, title string, category string, payee string, installment string, amount decimal(18,2)"


def entry(txn, amount, day=None, category="Lazer", payee="Loja", installment="N/A", ledger=1):
    return ledger, txn, day and dt.date.fromisoformat(day), "t", category, payee, installment, Decimal(amount)


def test_unusual_amounts(spark):
    rows = [entry("a", "-10"), entry("b", "-12"), entry("c", "-20"), entry("typo", "-800"), entry("refund", "5000"),
            entry("zero", "0"), entry("d", "-1", category="Pets"), entry("alone", "-900", category="Pets"), entry("other", "-9000", ledger=2)]
    ledger = spark.createDataFrame(rows, LEDGER)
    got = {r.txn_id: r.typical_amount for r in corrections.unusual_amounts(ledger).collect()}
    assert got == {"typo": Decimal("16.000")}
    assert corrections.unusual_amounts(ledger, 51).count() == 0
    # Of two rows the median lies in the middle, so the larger one is less than twice as large.
    assert {r.txn_id for r in corrections.unusual_amounts(ledger, 1).collect() if r.txn_date is None} == {"c", "typo", "refund", "alone", "other"}


def test_repeated_entries(spark):
    rows = [
        entry("a", "-30", "2026-01-30", payee="Café"), entry("b", "-30", "2026-02-02", payee=" CAFE "), entry("c", "-30", "2026-02-02", payee="café"),
        entry("later", "-30", "2026-02-06", payee="Café"), entry("sign", "30", "2026-02-02", payee="Café"),
        entry("first", "-9", "2026-03-01", installment="1/3"), entry("second", "-9", "2026-03-01", installment="2/3"),
        entry("nobody", "-5", "2026-03-01", payee="N/A"), entry("nobody2", "-5", "2026-03-01", payee="N/A"), entry("undated", "-30", payee="Café"),
        entry("elsewhere", "-30", "2026-01-30", payee="Café", ledger=2),
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    got = {r.txn_id: (r.repeat_of, r.days_apart, r.payee) for r in corrections.repeated_entries(ledger).collect()}
    assert got == {"b": ("a", 3, " CAFE "), "c": ("b", 0, "café")}
    assert {r.txn_id for r in corrections.repeated_entries(ledger, 4).collect()} == {"b", "c", "later"}


@pytest.mark.parametrize("days", [0, 3, 40])
def test_repeats_are_found_over_the_borders_of_stretches(spark, days):
    start = dt.date(2024, 1, 1)
    offsets = [0, 1, 5, 30, 31, 32, 33, 60, 95, 96, 128, 129, 131, 172, 400]
    ledger = spark.createDataFrame([entry(f"{k:03}", "-7", (start + dt.timedelta(k)).isoformat()) for k in offsets], LEDGER)
    expected = {(f"{b:03}", f"{a:03}", b - a) for a, b in zip(offsets, offsets[1:]) if b - a <= days}
    assert {(r.txn_id, r.repeat_of, r.days_apart) for r in corrections.repeated_entries(ledger, days).collect()} == expected


def test_forecast_spending(spark):
    spend = {1: "10", 2: "30", 4: "20.01", 5: "999", 12: "7"}
    totals = spark.createDataFrame([(1, m, Decimal(s)) for m, s in spend.items()] + [(2, m, Decimal(m)) for m in (1, 2, 3)],
                                   "ledger_id long, month_no int, spend decimal(18,2)")
    got = {(r.ledger_id, r.pay_month): (r.forecast, r.actual) for r in forecasts.forecast_spending(totals).collect()}
    assert got == {
        (1, "Maio"): (Decimal("20.01"), Decimal("999")), (1, "Dezembro"): (Decimal("25.01"), Decimal("7")), (2, "Abril"): (Decimal("2"), None),
    }


def test_forecasts_beat_repeating_the_last_month(spark, data_root):
    folder = f"{data_root}/sf0.01"
    months = {(r.ledger_id, r.month_no): r.spend for r in jobs.monthly_totals(spark, folder).collect()}
    rows = [r for r in jobs.forecast_spending(spark, folder).collect() if r.actual is not None]
    latest = lambda r: months[r.ledger_id, max(m for ledger, m in months if ledger == r.ledger_id and m < r.month_no)]
    assert len(rows) >= 200
    assert sum(abs(r.forecast - r.actual) for r in rows) <= Decimal("0.8") * sum(abs(latest(r) - r.actual) for r in rows)


def test_year_end_carryover(spark, tmp_path):
    page = lambda ledger, txn, amount, category: landed_row(ledger, txn, properties(amount=amount, category=category, month="Janeiro"))
    rows = [page(1, "a", 300.0, "Renda fixa"), page(1, "b", 400.0, "Moradia"), page(2, "c", 50.0, "Moradia"), page(3, "d", 1.0, "Lazer")]
    years = {1: 2024, 2: 2024, 3: 2025, 4: 2026, 5: 2024}
    opening = {1: 1000.0, 2: None, 3: 1250.0, 4: 9.0, 5: 1.0}
    settings = [(i, f"db-{i}", "Ana", y, opening[i], None, SETTINGS_TIME) for i, y in years.items()]
    debts = [(1, "house", "Moradia", 5000.0), (3, "house", "Moradia", 4550.0)]
    households = [(1, 7), (2, 7), (3, 7), (4, 7), (5, None), (6, 7)]
    tables_dir = write_tables(spark, str(tmp_path), rows, settings, debts=debts, households=households)
    got = {(r.ledger_year, r.item): tuple(None if v is None else float(v) for v in tuple(r)[3:])
           for r in jobs.year_end_carryover(spark, tables_dir, dt.date(2026, 11, 15)).collect()}
    assert got == {
        (2024, "balance"): (1300.0, 1250.0, -50.0), (2024, "house"): (4550.0, 4550.0, 0.0), (2024, "land"): (0.0, 0.0, 0.0),
        (2025, "balance"): (1250.0, 9.0, -1241.0), (2025, "house"): (4550.0, 0.0, -4550.0), (2025, "land"): (0.0, 0.0, 0.0),
    }
    assert jobs.year_end_carryover(spark, tables_dir, dt.date(2025, 1, 1)).count() == 3
