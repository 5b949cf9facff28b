"""Odd landed rows: malformed texts, duplicates, stale versions and deletions.

Every ledger, page and value here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest

from ledgerspark import jobs
from tests.builders import ABSENT, landed_row, properties, write_tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
DECOMPOSED_MARCO = unicodedata.normalize("NFD", "Março")


def at(days: int) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def page(page_id, ledger_id=9, snapshot=0, edited=0, archived=False, response_no=0, **props):
    base = dict(date="05/03/2026", bank="A", title="Item", amount=10.0, category="Supermercado", month="Março",
                payee="Loja", description="d", installment=ABSENT)
    base.update(props)
    return landed_row(ledger_id, page_id, properties(**base), snapshot_at=at(snapshot), response_no=response_no,
                      edited=at(edited), archived=archived)


ROWS = [
    # dates
    page("d1", date="5/3/2026"), page("d2", date="2026-03-05"), page("d3", date="31/02/2026"),
    page("d4", date="00/13/2025"), page("d5", date=""), page("d6", date=None), page("d7", date=ABSENT),
    page("d8", date="ontem"), page("d9", date=" 05/03/2026"), page("d10", date="05/03/20261"),
    # installments
    page("i1", installment="2/5"), page("i2", installment=" 1 / 3 "), page("i3", installment="+1/03"),
    page("i4", installment="1/2/3"), page("i5", installment="3/"), page("i6", installment="x/y"),
    page("i7", installment="99999999999/2"), page("i10", installment="1/99999999999"), page("i8", installment="03/2026"), page("i9", installment="5/3"),
    page("i10", installment="à vista"), page("i11", installment="-1/1"),
    # labels
    page("c1", category="PAGAMENTO DE CARTÃO"), page("c2", category="Pagamento de cartão - Nubank"),
    page("c3", category="Supermercado "), page("c4", category="moradia"), page("c5", category=ABSENT),
    page("c6", category=None), page("m1", month=DECOMPOSED_MARCO), page("m2", month="03/2026"),
    page("m3", month=None),
    # texts
    page("t1", title=["Primeira", "Segunda"]), page("t2", title=None), page("t3", title=ABSENT),
    page("t4", payee=None, description=["a", "b"]),
    # amounts
    page("a1", amount=None), page("a2", amount=ABSENT), page("a3", amount=2.675), page("a4", amount=-0.0),
    page("a5", amount=4.7299999999999995),
    # versions: a later edit wins; a re-sent copy and an exact duplicate change nothing
    page("v1", snapshot=0, edited=0, amount=1.0), page("v1", snapshot=1, edited=1, amount=2.0),
    page("v1", snapshot=2, edited=1, amount=2.0), page("v1", snapshot=2, edited=1, amount=2.0),
    # a deletion, then an older version landing late
    page("x1", snapshot=0, edited=0), page("x1", snapshot=1, edited=2, archived=True),
    page("x1", snapshot=3, edited=1, amount=99.0),
    # same version in two responses of one fetch: the later response wins
    page("r1", snapshot=0, edited=0, response_no=0, amount=5.0), page("r1", snapshot=0, edited=0, response_no=1, amount=6.0),
]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("odd")), ROWS)


@pytest.fixture(scope="module")
def ledger(spark, odd):
    return {r.txn_id: r for r in jobs.ingest_ledger(spark, odd).collect()}


def test_dates(ledger):
    assert ledger["d1"].txn_date == dt.date(2026, 3, 5)
    for txn in ["d2", "d3", "d4", "d5", "d6", "d7", "d8", "d9", "d10"]:
        assert ledger[txn].txn_date is None, txn


def test_parse_dates_has_one_null_text_row(spark, odd):
    texts = [r.date_text for r in jobs.parse_dates(spark, odd).collect()]
    assert texts.count(None) == 1


def test_installments(spark, odd):
    parsed = {r.txn_id: (r.inst_no, r.inst_total) for r in jobs.parse_installments(spark, odd).collect()}
    assert parsed == {"i1": (2, 5), "i2": (1, 3), "i3": (1, 3), "i8": (3, 2026), "i9": (5, 3), "i11": (-1, 1)}
    expanded = jobs.expand_installments(spark, odd, dt.date(2026, 11, 15)).collect()
    counts = {}
    for r in expanded:
        counts[r.txn_id] = counts.get(r.txn_id, 0) + 1
    assert counts == {"i1": 4, "i2": 3, "i3": 3, "i11": 3}
    labels = sorted(r.label for r in expanded if r.txn_id == "i3")
    assert labels == ["1/3", "2/3", "3/3"]


def test_labels_match_exactly(ledger):
    assert ledger["c3"].macro_group == "Outros" and ledger["c4"].macro_group == "Outros"
    assert ledger["c5"].category == "N/A" and ledger["c6"].category == "N/A"
    assert ledger["m1"].month_no is None and ledger["m2"].month_no is None and ledger["m3"].pay_month == "N/A"


def test_card_bills(spark, odd):
    real = {r.txn_id for r in jobs.real_expenses(spark, odd).collect()}
    gross = {r.txn_id for r in jobs.gross_outflows(spark, odd).collect()}
    assert "c1" not in real and "c2" not in real
    assert "c1" in gross and "c2" in gross


def test_texts(ledger):
    assert ledger["t1"].title == "Primeira"
    assert ledger["t2"].title == "Sem Título" and ledger["t3"].title == "N/A"
    assert ledger["t4"].payee == "N/A" and ledger["t4"].description == "a"


def test_amounts(ledger):
    assert ledger["a1"].amount == Decimal("0.00") and ledger["a2"].amount == Decimal("0.00")
    assert ledger["a3"].amount == Decimal("-2.68")
    assert str(ledger["a4"].amount) == "0.00"
    assert ledger["a5"].amount == Decimal("-4.73")


def test_versions_and_deletions(ledger, spark, odd):
    assert ledger["v1"].amount == Decimal("-2.00")
    assert "x1" not in ledger
    assert ledger["r1"].amount == Decimal("-6.00")
    feed = {(r.page_id, r.version_no): r.change for r in jobs.page_change_feed(spark, odd).collect() if r.page_id in ("v1", "x1")}
    assert feed == {("v1", 1): "insert", ("v1", 2): "update", ("x1", 1): "insert", ("x1", 2): "update", ("x1", 3): "delete"}


def test_quarantine_report(spark, odd):
    issues = {}
    for r in jobs.validate_landed_pages(spark, odd).collect():
        issues.setdefault(r.page_id, set()).add((r.issue, r.raw_value))
    assert ("bad_date", "2026-03-05") in issues["d2"]
    assert ("bad_date", None) in issues["d7"]
    assert ("missing_amount", None) in issues["a1"] and ("missing_amount", None) in issues["a2"]
    assert ("unknown_month", DECOMPOSED_MARCO) in issues["m1"]
    assert ("unknown_category", "Supermercado ") in issues["c3"]
    assert ("bad_installment", "1/2/3") in issues["i4"]
    assert not [i for i in issues.get("i7", []) if "installment" in i[0]]
    assert ("long_installment", "1/99999999999") in issues["i10"]
    assert ("long_installment", "03/2026") in issues["i8"]
    assert "i1" not in issues and "i9" not in issues
    quality = jobs.ledger_quality_summary(spark, odd).collect()[0]
    assert quality.landed_rows == len(ROWS)
    assert quality.rows == len({r["page_id"] for r in ROWS}) - 1


def test_fetch_completeness(spark, odd):
    fetches = {r.snapshot_at.replace(tzinfo=None): r for r in jobs.check_snapshot_completeness(spark, odd).collect()}
    first = fetches[at(0).replace(tzinfo=None)]
    assert (first.responses, first.last_response, first.complete) == (2, 1, False)


def test_owner_name_that_is_not_a_pattern_matches_literally(spark, tmp_path):
    # Made-up ledger whose owner name is not a valid regular expression.
    rows = [page("o1", ledger_id=5, payee="Ana (casa"), page("o2", ledger_id=5, payee="Loja"),
            page("o3", ledger_id=6, payee="Banana Boa"), page("o4", ledger_id=6, payee="Feira")]
    settings = [(5, "db-5", "Ana (casa", 2026, None, None, T0), (6, "db-6", "ana", 2026, None, None, T0)]
    folder = write_tables(spark, str(tmp_path / "names"), rows, settings)
    kept = {r.txn_id for r in jobs.third_party_expenses(spark, folder).collect()}
    assert kept == {"o2", "o4"}
