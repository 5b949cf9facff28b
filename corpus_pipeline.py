"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. `run` writes every stage's result as
Parquet in the cluster's shared folder and reads it back as the next one's docs. All stages but the last
return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.exact_dedup import find_exact_copies
from ledgerspark.llm.packing import pack_documents
from ledgerspark.llm.quality import score_quality
from ledgerspark.llm.queries import ACCEPTED_QUALITY, read_table, tasks_for, tokenizer_path
from ledgerspark.llm.simhash import find_near_duplicates
from ledgerspark.llm.source_mixing import mix_sources
from ledgerspark.llm.staging import stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the ids in `dropped`; rows without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, read_table(spark, tables_dir, "labels"), learn_from=F.lit(True))
    return _without(docs, scored.where(F.col("score") < ACCEPTED_QUALITY))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts, the one with the smallest id.

    Rows that repeat an id and its text become one row; a row without an id is compared with its like only.
    """
    copies = stored(find_exact_copies(docs), "exact-copies")
    ids = copies.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    left = _without(docs, ids.where(~F.col("kept")))
    return left.dropDuplicates(["doc_id", "text"]) if ids.where("rows > 1").head(1) else left


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    groups = find_near_duplicates(docs, shingle_words=3, radius=3)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once; small sources are read up to twice to even out the mixture."""
    return mix_sources(docs, most_repeats=2.0).select(docs.columns)


def pack_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of at most 1024 tokens, similar documents together."""
    return pack_documents(docs, tokenizer_path(), tasks_for(spark))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_similar),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of `tables_dir` and return the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
