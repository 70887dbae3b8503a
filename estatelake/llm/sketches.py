"""Document fingerprints: every shingle hash below a fixed threshold.

Such a sketch keeps the same fraction of every text, so a long document keeps many hashes and a
short one few, and hashes kept from one text are kept from any other that has the shingle.  The
sketch of a union is the union of the sketches, and the share of one text contained in another
can be estimated however unequal their lengths are.

All of it is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.common import read_table
from estatelake.operators.stats import materialize, ordered_cumsum

SHINGLE_WORDS = 5
KEPT = 2                      # one of so many hashes is kept, 2 at least; fewer hashes would say little about short texts


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, kept: int = KEPT) -> Column:
    """The sorted different hashes of the text's word shingles that lie below the threshold.

    A text of fewer words is one shingle; a text without a word has an empty sketch.  Where no
    hash lies below the threshold, the smallest one is kept, so that only such texts are empty.
    """
    n = shingle_words
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    hashes = F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (n - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, n)))).otherwise(F.array().cast("array<bigint>")))
    below = F.transform(hashes, lambda all_: F.struct(
        F.array_min(all_).alias("least"),
        F.filter(all_, lambda h: (h >= 0) & (h <= (1 << 64) // kept - 1)).alias("low")))[0]
    return F.transform(F.array(below), lambda b: F.when(
        (F.size(b["low"]) > 0) | b["least"].isNull(), F.array_sort(F.array_distinct(b["low"]))
    ).otherwise(F.array(b["least"])))[0]


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller sketch's text that the other text contains, 0 to 1.  Two
    empty sketches are alike (1); an empty and another one are not (0)."""
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller)
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have, 0 to 1; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    both = F.size(a) + F.size(b) - common
    return F.when(both > 0, common / both).otherwise(F.lit(1.0))


def short_sketch(hashes: Column) -> Column:
    """The upper half of each hash, which is enough to compare two texts and half as much to shuffle."""
    return F.array_distinct(F.transform(hashes, lambda h: F.shiftright(h, 32).cast("int")))


def sketch_text(hashes: Column) -> Column:
    """A sketch as a string: 16 hex digits for each hash."""
    return F.concat_ws("", F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")))


def with_next(documents: DataFrame) -> DataFrame:
    """Each document (``doc_id, text``) with the short sketch and the beginning of the one after it.

    The next document is the one with the next smaller id; after the smallest comes the largest.
    Rows with one id follow each other by a hash of their texts, and a missing id is the smallest;
    repeated rows are one document with several rows.  Returns ``doc_id, n_chars, text,
    next_start`` (as many characters as half of ``text``) and ``next_sketch`` (a short one).

    Only ids, hashes and lengths are put in order.  Whole texts are shuffled once; the part that
    the neighbour needs follows them.
    """
    marked = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text")
    lengths = marked.select("key", F.char_length("text").alias("n"), F.lit(1).alias("one")).distinct()
    ranks = materialize(ordered_cumsum(lengths, ["key"], "one", "rank"), "ranks").drop("one")
    last = ranks.agg(F.max("rank")).first()[0] or 0
    after = F.when(F.col("rank") == 1, F.lit(last)).otherwise(F.col("rank") - 1)
    takers = ranks.select(after.alias("rank"), F.col("key").alias("taker"),
                          F.floor(F.col("n") / 2).cast("int").alias("half"))
    pairs = ranks.join(takers, "rank").select("key", "taker", "half")
    given = (marked.join(pairs, "key")
             .select(F.col("taker").alias("key"), F.left("text", "half").alias("next_start"),
                     short_sketch(sketch(F.col("text"))).alias("next_sketch"))
             .dropDuplicates(["key"]))
    return marked.join(given, "key").select(
        F.col("key.doc_id").alias("doc_id"), F.char_length("text").alias("n_chars"), "text", "next_start",
        "next_sketch")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each.

    The edited text has its second half replaced by the beginning of the next document.  Columns:
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint``, the likeness to the
    edited text and to the next document (``near_edited, near_next``), and the share of the
    smaller text that the other contains (``edited_containment``).
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next_start", half))
    sketches = (with_next(read_table(spark, folder, "documents")).withColumn("edited", edited)
                .select("doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                        sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("other"), "next_sketch"))
    own, other, following = F.col("own"), F.col("other"), F.col("next_sketch")
    return sketches.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
                           sketch_text(own).alias("fingerprint"), sketch_text(other).alias("edited_fingerprint"),
                           resemblance(own, other).alias("near_edited"), resemblance(short_sketch(own), following).alias("near_next"),
                           containment(own, other).alias("edited_containment"))
