"""The stored ledger absorbs fetches in place and equals a full rebuild however rows arrive."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.functions.joins import bounded_broadcast
from ledgerspark.plans import ledger_store
from ledgerspark.sources import tables
from ledgerspark.streaming import ledger_stream


def _sorted(df):
    return sorted(df.collect(), key=lambda r: (r.ledger_id, r.txn_id))


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    landed = tables.read_landed_pages(spark, sample_dir)
    taxonomy = bounded_broadcast(tables.read_taxonomy(spark, sample_dir))
    calendar = bounded_broadcast(tables.read_calendar(spark, sample_dir))
    full = _sorted(jobs.ingest_ledger(spark, sample_dir))
    return landed, taxonomy, calendar, full


def test_merge_in_pieces_in_any_order_equals_rebuild(spark, inputs, tmp_path):
    landed, taxonomy, calendar, full = inputs
    root = str(tmp_path / "store")
    cut = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    ledger_store.create_store(landed.filter(F.col("snapshot_at") <= cut), taxonomy, calendar, root)
    later = landed.filter(F.col("snapshot_at") > cut)
    pieces = later.randomSplit([1.0, 1.0, 1.0], seed=7)
    for piece in reversed(pieces):
        ledger_store.merge_into_store(piece, taxonomy, calendar, root)
    assert _sorted(ledger_store.read_ledger(spark, root)) == full
    ledger_store.merge_into_store(pieces[0], taxonomy, calendar, root)
    assert _sorted(ledger_store.read_ledger(spark, root)) == full


def test_deleted_page_is_not_revived_by_an_older_version(spark, inputs, tmp_path):
    landed, taxonomy, calendar, _ = inputs
    archived = landed.filter(F.col("archived")).select("ledger_id", "page_id").distinct().limit(5)
    pages = landed.join(archived, ["ledger_id", "page_id"])
    root = str(tmp_path / "store")
    ledger_store.merge_into_store(pages.filter(F.col("archived")), taxonomy, calendar, root)
    ledger_store.merge_into_store(pages.filter(~F.col("archived")), taxonomy, calendar, root)
    live = ledger_store.read_ledger(spark, root)
    version = F.struct("last_edited_time", "snapshot_at", "response_no")
    deleted = pages.groupBy("ledger_id", "page_id").agg(F.max_by("archived", version).alias("gone")).filter("gone").count()
    assert deleted > 0
    assert live.count() == archived.count() - deleted
    assert ledger_store.read_tombstones(spark, root).count() == deleted


def test_stream_with_restart_equals_rebuild(spark, inputs, tmp_path):
    landed, taxonomy, calendar, full = inputs
    source = str(tmp_path / "landing")
    pieces = landed.randomSplit([1.0] * 4, seed=3)
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")
    for i, piece in enumerate(pieces[:2]):
        piece.write.mode("append").parquet(source)
    first = ledger_stream.stream_ledger_updates(spark, source, taxonomy, calendar, store, checkpoint)
    assert first.count() > 0
    for piece in pieces[2:]:
        piece.write.mode("append").parquet(source)
    pieces[0].write.mode("append").parquet(source)
    result = ledger_stream.stream_ledger_updates(spark, source, taxonomy, calendar, store, checkpoint,
                                                 max_files_per_trigger=2)
    assert _sorted(result) == full


def test_store_without_rows_before_the_cutoff(spark, inputs, sample_dir, tmp_path):
    early = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    assert _sorted(jobs.merge_snapshot_into_ledger(spark, sample_dir, early, str(tmp_path / "store"))) == inputs[3]


def test_compacted_store_has_the_same_rows(spark, inputs, tmp_path):
    landed, taxonomy, calendar, full = inputs
    root = str(tmp_path / "store")
    for piece in landed.randomSplit([1.0, 1.0], seed=5):
        ledger_store.merge_into_store(piece, taxonomy, calendar, root)
    before = ledger_store.read_ledger(spark, root)
    ledger_store.compact_store(spark, root)
    assert _sorted(ledger_store.read_ledger(spark, root)) == full
    assert _sorted(before) == full


def test_store_is_compacted_once_it_has_grown(spark, inputs, tmp_path):
    landed, taxonomy, calendar, full = inputs
    root = str(tmp_path / "store")
    compacted = []
    for _ in range(4):
        ledger_store.merge_into_store(landed, taxonomy, calendar, root)
        compacted.append(ledger_store.compact_when_grown(spark, root))
    assert compacted == [False, False, True, False]
    assert _sorted(ledger_store.read_ledger(spark, root)) == full


def test_reading_some_parts_opens_only_their_files(spark, inputs, tmp_path):
    landed, taxonomy, calendar, full = inputs
    root = str(tmp_path / "store")
    ledger_store.create_store(landed, taxonomy, calendar, root)
    part = spark.createDataFrame([(full[0].ledger_id,)], "ledger_id long").select(ledger_store.part_of(F.col("ledger_id"))).first()[0]
    some = ledger_store.read_ledger(spark, root, [part])
    assert {r for r in full if r.ledger_id == full[0].ledger_id} <= set(some.collect()) < set(full)
    assert "PartitionFilters: [isnotnull(part" in some._jdf.queryExecution().executedPlan().toString()


def test_streams_read_late_files_and_replaced_tables(spark, inputs, sample_dir, tmp_path):
    landed, _, _, full = inputs
    folder, state = tmp_path / "tables", str(tmp_path / "state")
    folder.mkdir()
    for name in os.listdir(sample_dir):
        if not name.startswith("landed_pages"):
            os.symlink(os.path.join(sample_dir, name), folder / name)
    first, second = landed.randomSplit([1.0, 1.0], seed=9)
    table = str(folder / "landed_pages.parquet")
    first.coalesce(1).write.parquet(table)
    jobs.stream_ledger_updates(spark, str(folder), state)
    before = set(os.listdir(table))
    second.coalesce(1).write.mode("append").parquet(table)
    for name in set(os.listdir(table)) - before:
        os.utime(os.path.join(table, name), (1e9, 1e9))
    assert _sorted(jobs.stream_ledger_updates(spark, str(folder), state)) == full
    first.coalesce(1).write.mode("overwrite").parquet(table)
    replaced = _sorted(jobs.stream_ledger_updates(spark, str(folder), state))
    assert replaced == _sorted(jobs.ledger_of(spark, str(folder))) != full


def test_cash_flow_stream_without_a_known_month(spark, inputs, tmp_path):
    landed, taxonomy, calendar, _ = inputs
    source = str(tmp_path / "landing")
    landed.filter("properties.`Mês de pagamento`.select is null").write.parquet(source)
    folders = [str(tmp_path / name) for name in ("store", "flow", "checkpoint")]
    assert ledger_stream.stream_cash_flow(spark, source, taxonomy, calendar, *folders).count() == 0


def test_stream_cash_flow_equals_batch(spark, inputs, sample_dir, tmp_path):
    landed, taxonomy, calendar, _ = inputs
    source = str(tmp_path / "landing")
    for piece in landed.randomSplit([1.0] * 3, seed=11):
        piece.write.mode("append").parquet(source)
    flow = ledger_stream.stream_cash_flow(
        spark, source, taxonomy, calendar, str(tmp_path / "store"), str(tmp_path / "flow"),
        str(tmp_path / "checkpoint"), max_files_per_trigger=1,
    )
    key = lambda r: (r.ledger_id, r.month_no)
    assert sorted(flow.collect(), key=key) == sorted(jobs.cash_flow(spark, sample_dir).collect(), key=key)


def test_ledger_as_of_reads_only_earlier_fetches(spark, sample_dir):
    cut = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    early = jobs.ledger_as_of(spark, sample_dir, cut)
    landed = tables.read_landed_pages(spark, sample_dir).filter(F.col("snapshot_at") <= F.lit(cut))
    assert _sorted(early) == _sorted(jobs.ledger_of(spark, sample_dir, landed))
    late = jobs.ledger_as_of(spark, sample_dir, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert _sorted(late) == _sorted(jobs.ingest_ledger(spark, sample_dir))
