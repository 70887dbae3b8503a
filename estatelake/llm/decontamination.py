"""Find benchmark passages in documents by a prefix-filtered join on word shingles.

Benchmark items are cut into windows of ten words.  A window can only occur where all of its
shingles occur, so it is enough to look where its rarest one does: the documents' shingles are
matched with those of the benchmark, the matches say how rare each is, and each window joins on
one shingle alone.  Places where the window would begin before the document or end after it are
dropped, and what is left is compared word by word.

All of it is column expressions and joins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.common import broadcast_if_small, read_table
from estatelake.operators.stats import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BROADCAST_SHINGLES = 500_000  # so many 64-bit hashes take some 20 MB; more are shuffled


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def shingles(words: Column, n: int) -> Column:
    """``place, shingle`` (a hash) of every ``n`` consecutive words, places from 0."""
    return F.when(F.size(words) >= n, F.transform(
        F.sequence(F.lit(0), F.size(words) - n),
        lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i + 1, n)).alias("shingle"))))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, window`` (words joined by a space) and its ``size``; an item of fewer words is
    one window, and an item without a word has none."""
    size = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(size - (window_words - 1), F.lit(1)))
    return (benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(size > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words)))
                    .alias("part"))
            .select("item_id", F.concat_ws(" ", "part").alias("window"), F.size("part").alias("size")).distinct())


def find_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the windows occur in the documents, exactly.

    ``documents`` has ``doc_id, text``.  Returns, for every row, ``key`` (the id and a hash of the
    text), ``n_words`` and ``hits``: an array of ``start, size, window``, NULL where none occurs.
    """
    keyed = documents.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"),
                             words_of(F.col("text")).alias("words"))
    different = windows.select("window", "size").distinct() \
        .withColumn("length", F.least("size", F.lit(SHINGLE_WORDS)))
    lengths = sorted(row["length"] for row in different.select("length").distinct().collect())
    parts = materialize(_of_lengths(different.withColumn("words", F.split("window", " ")), lengths,
                                    ["window", "size"]), "benchmark-shingles")
    wanted = parts.select("shingle").distinct()
    found = materialize(_of_lengths(keyed, lengths, ["key"])
                        .join(broadcast_if_small(wanted, parts.count(), BROADCAST_SHINGLES), "shingle"),
                        "found-shingles")
    rarity = found.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (parts.join(rarity, "shingle", "left").groupBy("window", "size")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "shingle")).alias("best"))
              .where("best.n > 0")
              .select("window", "size", F.col("best.place").alias("offset"), F.col("best.shingle").alias("shingle")))
    places = (found.join(rarest, "shingle").where("place >= offset")
              .groupBy("key").agg(F.collect_set(F.struct((F.col("place") - F.col("offset")).alias("start"),
                                                         "size", "window")).alias("places")))
    occurs = lambda p: ((p["start"] + p["size"] <= F.size("words"))
                        & (F.concat_ws(" ", F.slice("words", p["start"] + 1, p["size"])) == p["window"]))
    return keyed.join(places, "key", "left").select(
        "key", F.size("words").cast("long").alias("n_words"), F.filter("places", occurs).alias("hits"))


def _of_lengths(rows: DataFrame, lengths: list[int], columns: list[str]) -> DataFrame:
    """The shingles of ``words``, of each of the lengths that the benchmark needs; windows only
    of their own length."""
    out = rows.select(*columns, F.lit(0).alias("place"), F.lit(0).cast("long").alias("shingle")).where("false")
    for n in lengths:
        some = rows.where(F.col("length") == n) if "length" in rows.columns else rows
        out = out.unionByName(some.select(*columns, F.explode(shingles(F.col("words"), n)).alias("s"))
                              .select(*columns, "s.place", "s.shingle"))
    return out


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    Per row of ``documents`` (``doc_id, text``): ``key, n_words, n_hit`` (words inside any
    occurrence of a window) and ``items``, the sorted ids of the items with occurring windows as
    strings.  A missing text has no words.  An empty benchmark hits nothing.
    """
    windows = materialize(benchmark_windows(benchmark), "benchmark-windows")
    hit = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1))))
    checked = materialize(find_windows(documents, windows).select(
        "key", "n_words", F.coalesce(F.size(hit), F.lit(0)).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("hits", lambda h: h["window"])).alias("windows")), "contamination")
    items = (checked.where("n_hit > 0").select("key", F.explode("windows").alias("window")).distinct()
             .join(windows.select("item_id", "window"), "window").groupBy("key")
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    none = F.array().cast("array<string>")
    return (checked.drop("windows").join(items, "key", "left")
            .withColumn("items", F.coalesce("items", none)))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document: ``doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated``."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("key.doc_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
