"""Landed API response files and written reports round-trip exactly."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators.pages import flatten_pages
from ledgerspark.sources import reports, tables
from tests.builders import ABSENT, properties


def test_api_responses_become_landed_rows(spark, tmp_path):
    # Made-up API responses: two responses of one fetch and one response without results.
    page = {"id": "p1", "created_time": "2026-01-02T00:00:00Z", "last_edited_time": "2026-01-03T00:00:00Z",
            "archived": False,
            "properties": properties(date="21/01/2026", bank="B", title=["Notebook", "extra"], amount=300.0,
                                     category="Eletrônicos", month="Janeiro", payee="Loja", description=None,
                                     installment="2/5")}
    empty = {"id": "p2", "created_time": "2026-01-02T00:00:00Z", "last_edited_time": "2026-01-03T00:00:00Z",
             "archived": False, "properties": properties(title=None, amount=None)}
    responses = {0: {"results": [page], "has_more": True, "next_cursor": "c1"},
                 1: {"results": [empty], "has_more": False, "next_cursor": None},
                 2: {"has_more": False}}
    for n, body in responses.items():
        folder = tmp_path / "ledger_id=7" / "snapshot_us=1767225600000000" / f"response_no={n}"
        folder.mkdir(parents=True)
        (folder / "part.json").write_text(json.dumps(body))
    landed = tables.read_api_responses(spark, str(tmp_path))
    rows = {r.page_id: r for r in flatten_pages(landed).collect()}
    assert set(rows) == {"p1", "p2"}
    assert (rows["p1"].title, rows["p1"].stored_amount, rows["p1"].description, rows["p1"].response_no) == (
        "Notebook", 300, "N/A", 0)
    assert (rows["p2"].title, rows["p2"].stored_amount, rows["p2"].bank, rows["p2"].date_text) == (
        "Sem Título", 0, "N/A", None)
    assert rows["p1"].ledger_id == 7 and rows["p2"].response_no == 1


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_report_round_trip(spark, sample_dir, tmp_path, fmt):
    df = jobs.expense_statement(spark, sample_dir)
    path = os.path.join(str(tmp_path), f"report_{fmt}")
    reports.write_report(df, path, fmt, sort_by=["ledger_id"])
    back = reports.read_report(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    reports.write_report(df, path, fmt)
    assert reports.read_report(spark, path).count() == df.count()


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_report_keeps_exact_values(spark, tmp_path, fmt):
    rows = [(1, "", "2026-01-02 03:04:05.678901"), (2, None, None), (3, 'a "b"\\, c\n d\\', "1999-12-31 23:59:59.000001"), (4, " x ", None)]
    df = spark.createDataFrame(rows, "id long, text string, at string").withColumn("at", F.col("at").cast("timestamp"))
    reports.write_report(df, str(tmp_path / "report"), fmt)
    assert sorted(reports.read_report(spark, str(tmp_path / "report")).collect()) == sorted(df.collect())


def test_absent_property_marker_is_not_data():
    assert properties(bank=ABSENT)["Banco"] is None


def test_people_property_takes_the_first_name(spark):
    from pyspark.sql import functions as F

    from ledgerspark.functions.properties import first_person

    # Made-up people properties: two names, none, and an absent property.
    df = spark.createDataFrame(
        [({"people": [{"name": "Bia"}, {"name": "Caio"}]},), ({"people": []},), (None,)],
        "p struct<people: array<struct<name: string>>>",
    )
    assert [r[0] for r in df.select(first_person(F.col("p"))).collect()] == ["Bia", "N/A", "N/A"]


def test_localized_columns(spark, sample_dir):
    from ledgerspark.operators.formatting import localize_columns

    rows = localize_columns(
        jobs.expense_statement(spark, sample_dir).filter("txn_date IS NOT NULL").limit(5),
        money=["amount"], dates=["txn_date"], with_currency=True,
    ).collect()
    for r in rows:
        assert r.amount.startswith("-R$ ") and "," in r.amount
        day, month, year = r.txn_date.split("/")
        assert len(day) == 2 and len(month) == 2 and len(year) == 4


def test_api_responses_as_a_stream(spark, tmp_path):
    from ledgerspark.functions.joins import bounded_broadcast
    from ledgerspark.operators.pages import build_ledger
    from ledgerspark.streaming import ledger_stream

    # Made-up API responses of two fetches: the second edits the first page and deletes the other.
    def response(n, snapshot_us, results):
        folder = tmp_path / "landing" / "ledger_id=3" / f"snapshot_us={snapshot_us}" / f"response_no={n}"
        folder.mkdir(parents=True)
        (folder / "part.json").write_text(json.dumps({"results": results, "has_more": False, "next_cursor": None}))

    def page(page_id, edited, amount, archived=False):
        return {"id": page_id, "created_time": "2026-01-01T00:00:00Z", "last_edited_time": edited, "archived": archived,
                "properties": properties(date="02/01/2026", category="Lazer", month="Janeiro", amount=amount)}

    response(0, 1767225600000000, [page("a", "2026-01-01T00:00:00Z", 10.0), page("b", "2026-01-01T00:00:00Z", 20.0)])
    response(0, 1767312000000000, [page("a", "2026-01-02T00:00:00Z", 15.0), page("b", "2026-01-02T00:00:00Z", 20.0, True)])
    taxonomy = bounded_broadcast(tables.read_taxonomy(spark))
    calendar = bounded_broadcast(tables.read_calendar(spark))
    stream = tables.stream_api_responses(spark, str(tmp_path / "landing"), max_files_per_trigger=1)
    streamed = ledger_stream.stream_ledger_updates(
        spark, stream, taxonomy, calendar, str(tmp_path / "store"), str(tmp_path / "checkpoint")
    ).collect()
    batch = build_ledger(tables.read_api_responses(spark, str(tmp_path / "landing")), taxonomy, calendar).collect()
    assert streamed == batch
    assert [(r.txn_id, str(r.amount)) for r in streamed] == [("a", "-15.00")]
