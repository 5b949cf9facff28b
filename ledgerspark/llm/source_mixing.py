"""A mixture of sources whose weights lie between their natural shares and an even split.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the shares, 0 makes all
sources equal. The exponent is bisected to the most even mixture that a repetition limit (or a target
entropy) allows. Each source then gives whole permutations of its blocks, and of the last permutation
only the blocks that its token budget still holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerspark.functions.joins import bounded_broadcast
from ledgerspark.llm.staging import stored

_HALVINGS = 40
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none. Letters of scripts that are written without
    spaces between words count one by one."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^\x20\x09-\x0D{_UNSPACED}]+|[{_UNSPACED}]")), F.lit(0)).cast("long")


def _place(block: Column | str, turn: Column | str, seed: int) -> Column:
    """Where a block comes in its source's permutation number `turn`."""
    return F.xxhash64(block, turn, F.lit(seed))


def source_plan(blocks: DataFrame, most_repeats: float, target_entropy: float | None) -> DataFrame:
    """source_key, tokens, exponent, weight and repeats per source from tokens per source and block.

    `repeats` is how often the source is read. The source read least is read exactly once, so no
    document is left out.
    """
    totals = blocks.groupBy("source_key").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    gathered = totals.agg(F.collect_list("tokens").alias("all"), F.sum("tokens").alias("sum")).where("sum > 0")
    gathered = gathered.withColumn("logs", F.transform("all", lambda t: F.log(t / F.col("sum"))))
    middle = "(r.low + r.high) / 2"
    lower, upper = f"struct(r.low as low, {middle} as high)", f"struct({middle} as low, r.high as high)"
    if target_entropy is not None:
        powers = f"transform(logs, x -> exp(x * {middle}))"
        total = f"aggregate({powers}, 0D, (s, x) -> s + x)"
        entropy = f"ln({total}) - aggregate(logs, 0D, (s, x) -> s + exp(x * {middle}) * x * {middle}) / {total}"
        move, end = f"if({entropy} >= {float(target_entropy)}, {upper}, {lower})", "low"
    else:
        repeats = f"exp((array_max(logs) - array_min(logs)) * (1 - {middle}))"
        move, end = f"if({repeats} <= {float(most_repeats)}, {lower}, {upper})", "high"
    bisected = gathered.withColumn("exponent", F.expr(f"aggregate(sequence(1, {_HALVINGS}), struct(0D as low, 1D as high), (r, step) -> {move}).{end}"))
    found = bisected.select("exponent", "sum", F.array_max("logs").alias("largest"), F.expr("aggregate(logs, 0D, (s, x) -> s + exp(x * exponent))").alias("total")).first()
    if found is None:
        return totals.select("source_key", "tokens", F.lit(1.0).alias("exponent"), F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"))
    share = F.log(F.col("tokens") / found["sum"])
    return totals.select(
        "source_key", "tokens", F.lit(found["exponent"]).alias("exponent"), (F.exp(share * found["exponent"]) / found["total"]).alias("weight"),
        F.exp((found["largest"] - share) * (1 - found["exponent"])).alias("repeats"),
    )


def mix_sources(documents: DataFrame, most_repeats: float = 2.0, target_entropy: float | None = None, blocks_per_source: int = 1024, seed: int = 5) -> DataFrame:
    """Every row of `documents` (doc_id, text, source and any others), once per time it is read.

    Adds turn (from 1), mix_weight, mix_tokens and mix_place, by which a reader sorts to meet the weights
    in every stretch of the mixture. Tokens are counted as words. With `target_entropy` (in nats) the
    exponent is the largest that reaches it; otherwise the smallest for which no source is read more
    than `most_repeats` times. The budget of a source's last turn is met to within one block. Rows
    without a source form a source of their own, rows without words are read once, and repeated rows are
    kept.
    """
    added = {
        "source_key": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
        "mix_block": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks_per_source)),
        "mix_tokens": word_count(F.col("text")),
    }
    keyed = documents.drop("turn", "mix_weight", "mix_place").withColumns(added)
    blocks = stored(keyed.groupBy("source_key", "mix_block").agg(F.sum("mix_tokens").alias("tokens")), "source-blocks")
    plan = stored(source_plan(blocks, most_repeats, target_entropy), "source-plan")

    last = F.floor("repeats") + 1
    budget = (F.col("repeats") - F.floor("repeats")) * F.col("all_tokens")
    order = Window.partitionBy("source_key").orderBy("place", "mix_block").rowsBetween(Window.unboundedPreceding, 0)
    turned = blocks.join(plan.withColumnRenamed("tokens", "all_tokens"), "source_key").withColumn("place", _place("mix_block", last, seed))
    fitting = turned.withColumn("read", F.sum("tokens").over(order)).where(F.col("read") <= budget * (1 + 1e-9))
    cuts = fitting.groupBy("source_key").agg(F.max(F.struct("place", "mix_block")).alias("cut"))
    plan = stored(plan.join(cuts, "source_key", "left"), "source-cuts")

    mixed = keyed.join(bounded_broadcast(plan.drop("tokens", "exponent")), "source_key", "left")
    in_last = F.coalesce(F.struct(_place("mix_block", last, seed).alias("place"), "mix_block") <= F.col("cut"), F.lit(False))
    turns = F.coalesce(F.floor("repeats") + in_last.cast("long"), F.lit(1).cast("long"))
    mixed = mixed.withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), turns)))
    share = (_place("mix_block", "turn", seed) / float(1 << 64) + F.col("turn") - 0.5) / F.coalesce("repeats", F.lit(1.0))
    return mixed.withColumn("mix_place", share).withColumnRenamed("weight", "mix_weight").drop("source_key", "mix_block", "repeats", "cut")
