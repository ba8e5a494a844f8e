"""Find benchmark items inside documents, with DataFrame functions only.

Every document is read as windows of an item's length in words. Only windows that share a run of
five words with some item can reach the similarity asked for, so the others need no fingerprint.
A window's SimHash has 64 bits, each the majority of that bit over the hashes of its words. Two
fingerprints within `radius` bits agree in at least one of radius + 1 blocks, so a join on blocks
finds all such pairs. Those are then compared exactly: the weighted Jaccard similarity of their
word runs, each weighted by how often it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.texts import keyed_texts

WORDS, SIMILARITY, RADIUS, BITS = 5, 0.8, 15, 64


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words (runs of letters and digits, lower case)."""
    return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def runs(hashes: Column, size: int) -> Column:
    """A hash of each run of `size` words, none if there are fewer words."""
    whole = F.transform(hashes, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, size))))
    return F.slice(whole, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))


def fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Add `fingerprint` to rows of keys and `words` (word hashes): each bit is what most words have there."""
    votes = [F.sum(F.shiftright("word", b).bitwiseAND(F.lit(1))).alias(f"bit{b}") for b in range(BITS)]
    counted = windows.select(*keys, F.explode("words").alias("word")).groupBy(*keys).agg(F.count("*").alias("n"), *votes)
    bits = [F.when(F.col(f"bit{b}") * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")) for b in range(BITS)]
    return counted.select(*keys, reduce(lambda x, y: x.bitwiseOR(y), bits).alias("fingerprint"))


def blocks(fingerprint: Column, radius: int) -> Column:
    """The bits cut into radius + 1 blocks, each with its place."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value")) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, first_word and n_words of the best window, similarity.

    Null and empty texts, and texts and items of fewer than five words, match nothing. Repeated rows count
    once. Case, punctuation and white space make no difference. Items of equal text are all reported.
    """
    texts = keyed_texts(docs, id_col, text_col)
    bench = items.select(F.col(item_id_col).alias("item_id"), word_hashes(F.col(item_text_col)).alias("item_words")).filter(F.size("item_words") >= WORDS).dropDuplicates()
    bench = bench.withColumn("item_runs", runs(F.col("item_words"), WORDS)).checkpoint()
    seeds = bench.select(F.posexplode("item_runs").alias("place", "run"), F.size("item_words").alias("n_words")).distinct()

    read = texts.select("doc_id", word_hashes(F.col("text")).alias("words"))
    placed = read.select("doc_id", F.posexplode(runs(F.col("words"), WORDS)).alias("at", "run"))
    windows = placed.join(seeds, "run").select("doc_id", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("first_word"), "n_words").distinct().checkpoint()

    holding = texts.join(windows.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", word_hashes(F.col("text")).alias("all_words"))
    cut = windows.join(holding, "doc_id").select("doc_id", "first_word", "n_words", F.slice("all_words", F.col("first_word") + 1, F.col("n_words")).alias("words"))
    cut = cut.dropDuplicates(["doc_id", "first_word", "n_words"]).checkpoint()
    window = ["doc_id", "first_word", "n_words"]
    left = fingerprints(cut, window).select(*window, "fingerprint", F.inline(blocks(F.col("fingerprint"), radius)))
    right = fingerprints(bench.select("item_id", F.col("item_words").alias("words")), ["item_id"])
    right = right.select("item_id", F.col("fingerprint").alias("item_fingerprint"), F.inline(blocks(F.col("fingerprint"), radius)))
    near = left.join(right, ["block", "value"]).filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= radius)
    near = near.select(*window, "item_id").distinct()

    pair = [*window, "item_id"]
    own = near.join(cut, window).select(*pair, F.explode(runs(F.col("words"), WORDS)).alias("run"), F.lit(1).alias("here"), F.lit(0).alias("there"))
    asked = near.join(bench, "item_id").select(*pair, F.explode("item_runs").alias("run"), F.lit(0).alias("here"), F.lit(1).alias("there"))
    weights = own.unionByName(asked).groupBy(*pair, "run").agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    compared = weights.groupBy(*pair).agg((F.sum(F.least("here", "there")) / F.sum(F.greatest("here", "there"))).alias("similarity")).filter(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words")).alias("best")
    return compared.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.similarity")


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
