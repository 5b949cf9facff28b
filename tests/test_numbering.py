"""Chunked row numbering equals a plain row_number, also for one very large group."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark.functions.numbering import Chunk, number_within


def test_chunked_numbering_matches_row_number(spark):
    # Made-up rows: one hot group holding most rows, NULL dates and repeated dates.
    rows = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 5).alias("g"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 40).cast("int"))).alias("d"),
        F.sha2(F.col("id").cast("string"), 256).alias("k"),
    )
    order = [F.col("d").asc_nulls_last(), F.col("k").asc()]
    chunked = number_within(
        rows, ["g"], order,
        [Chunk("_day", F.coalesce(F.col("d"), F.lit("9999-12-31").cast("date"))), Chunk("_p", F.substring("k", 1, 2))],
        name="pos",
    )
    plain = rows.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(chunked.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_descending_chunk(spark):
    rows = spark.range(0, 600).select((F.col("id") % 3).alias("g"), (F.col("id") % 17).cast("decimal(18,2)").alias("a"),
                                      F.col("id").cast("string").alias("k"))
    order = [F.col("a").desc(), F.col("k").asc()]
    chunked = number_within(rows, ["g"], order, [Chunk("_a", F.col("a"), ascending=False)], name="pos")
    plain = rows.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(chunked.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_two_level_chunks(spark):
    # Made-up rows: one group with many distinct amounts, numbered through a coarser band level.
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 4 == 0, F.lit(2)).otherwise(F.lit(1)).alias("g"),
        ((F.col("id") * 7919) % 1013).cast("decimal(18,2)").alias("a"),
        F.sha2(F.col("id").cast("string"), 256).alias("k"),
    )
    order = [F.col("a").desc(), F.col("k").asc()]
    chunked = number_within(
        rows, ["g"], order,
        [Chunk("_a", F.col("a"), ascending=False), Chunk("_p", F.substring("k", 1, 2))],
        name="pos",
        coarser=[[Chunk("_band", F.floor(F.log2(F.col("_a").cast("double") + 1) * 16), ascending=False)]],
    )
    plain = rows.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(chunked.collect(), key=repr) == sorted(plain.collect(), key=repr)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 30)), st.text("0123456789abcdef", min_size=1, max_size=6)),
                min_size=1, max_size=400, unique_by=lambda t: (t[0], t[2])))
def test_statement_numbering_on_generated_rows(spark, rows):
    # Generated rows: groups, optional day offsets and ids, made up for the test.
    df = spark.createDataFrame(rows, "g int, d int, k string").select(
        "g", F.date_add(F.lit("2026-01-01").cast("date"), F.col("d")).alias("d"), "k")
    order = [F.col("d").asc_nulls_last(), F.col("k").asc()]
    chunked = number_within(
        df, ["g"], order,
        [Chunk("_day", F.coalesce(F.col("d"), F.lit("9999-12-31").cast("date"))), Chunk("_p", F.substring("k", 1, 2))],
        name="pos",
    )
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(chunked.collect(), key=repr) == sorted(plain.collect(), key=repr)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_groups_without_a_key_are_numbered(spark):
    rows = spark.range(0, 60).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), F.col("id").alias("k"))
    chunked = number_within(rows, ["g"], [F.col("k").asc()], [Chunk("_tens", F.floor(F.col("k") / 10))], name="pos")
    plain = rows.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert sorted(chunked.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_rows_are_shuffled_once(spark):
    rows = spark.range(0, 100).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(number_within(rows, ["g"], [F.col("k").asc()], [Chunk("_tens", F.floor(F.col("k") / 10))]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    after_the_join = plan.split("SortMergeJoin")[0]
    assert "Window" in after_the_join and "Exchange" not in after_the_join


def made_up_purchases(spark):
    """Purchases made up for the test: equal amounts, either sign, one to 40 installments left, some labels without any."""
    return spark.range(0, 400).select(
        (F.col("id") % 3).alias("ledger_id"), F.sha2(F.col("id").cast("string"), 256).alias("txn_id"),
        ((F.col("id") % 23) - 11).cast("decimal(18,2)").alias("amount"), F.lit("Sofa").alias("title"), F.lit("Banco").alias("bank"),
        (F.col("id") % 5 + 1).cast("int").alias("inst_no"), (F.col("id") % 41).cast("int").alias("inst_total"),
    )
