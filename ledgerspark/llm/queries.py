"""The operators of this package applied to the whole tables of a folder.

Every function takes (spark, tables_dir) and returns one row per result; the operators' own modules
say what they do with null, empty and repeated rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.exact_dedup import find_exact_copies
from ledgerspark.llm.fill_in_middle import example_digests, fill_in_middle, frame_texts
from ledgerspark.llm.language_id import identify_languages
from ledgerspark.llm.packing import pack_documents
from ledgerspark.llm.personal_data import KINDS, find_personal_data
from ledgerspark.llm.quality import score_quality
from ledgerspark.llm.repeated_passages import remove_repeated_passages
from ledgerspark.llm.secret_scan import BASE_RULES, find_secrets
from ledgerspark.llm.simhash import find_near_duplicates
from ledgerspark.llm.source_mixing import mix_sources
from ledgerspark.llm.staging import id_checksum, stored
from ledgerspark.llm.token_files import read_token_files, write_token_files
from ledgerspark.llm.vector_search import nearest_by_inner_product
from ledgerspark.sources.folders import new_step_folder

ACCEPTED_QUALITY = 0.3


def tokenizer_path() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tasks_for(spark: SparkSession) -> int:
    """Partitions for steps that deal whole texts out anew: the session's shuffle setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning."""
    held_out = F.coalesce(id_checksum(F.col("doc_id")) % 3 == 1, F.lit(False))
    found = identify_languages(read_table(spark, tables_dir, "documents"), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every 50th vector among all others."""
    return nearest_by_inner_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents by source in a mixture that reads no source more than twice."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), most_repeats=2.0)
    return mixed.select("doc_id", "source", "turn", "mix_tokens", "mix_weight", "mix_place")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)


def describe_spans(found: DataFrame, kinds: list[str]) -> DataFrame:
    """doc_id, the number of `certain` spans of each kind, a checksum of their list, and all `spans` as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.expr(f"cast(size(filter(certain, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def locate_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document; counts and checksum are of the spans found by rules."""
    return describe_spans(find_personal_data(read_table(spark, tables_dir, "documents")), KINDS)


def locate_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document; counts and checksum are of those found by the base rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return describe_spans(found.withColumn("certain", F.filter("spans", lambda span: span["kind"].isin(kinds))), kinds)


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, with checksums of it and of the text rebuilt from it."""
    framed = stored(frame_texts(read_table(spark, tables_dir, "documents")), "framed-texts")
    return example_digests(fill_in_middle(framed, seed=7))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that also start elsewhere in the corpus."""
    left = remove_repeated_passages(read_table(spark, tables_dir, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(id_checksum(F.col("doc_id")) % 5 == 0, F.lit(False))
    scored = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids in ascending id order, read the files back and describe them."""
    folder = new_step_folder(spark, "token-files")
    files = stored(write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_path(), tasks_for(spark)), "token-file-list")
    before, starts = 0, []
    for row in files.orderBy("place").collect():
        starts.append((row["place"], before))
        before += row["n_ids"]
    offsets = spark.createDataFrame(starts, "place long, before long")
    found = read_token_files(files, folder).join(F.broadcast(offsets), "place")
    return found.select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")


def find_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the exact copy of it that stays."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), tasks_for(spark))
