"""Spelling variants of a vocabulary: words that one inserted, deleted or replaced letter parts.

Every word generates its edits, but almost none of them is a word.  Bloom filters of the vocabulary,
one for each word length, are broadcast and tell that inside the task that made the edits, so only
edits that are probably words are shuffled.  A join with the vocabulary then removes the rest.

An edit is never spelled out.  The key of a word is a sum over its letters, so the key of an edit
follows from that of its word, and a whole batch of words is probed letter by letter at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.operators.stats import materialize

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
RUN = r"[A-Za-zÀ-ÿ]+"
LONGEST_SHARD = 64            # longer words share one filter
BITS_PER_WORD = 32
MOST_FILTER_BYTES = 1 << 26   # of all filters together; a fuller filter only passes more edits on to the join
LEAST_BLOCKS = 1 << 10        # 64-bit blocks of a filter
CELLS_AT_ONCE = 1 << 20       # letters that are probed together

_VALUE = np.zeros(0x100, np.uint64)
_VALUE[[ord(letter) for letter in LETTERS]] = np.random.default_rng(5).integers(1, 1 << 63, len(LETTERS), np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def words_of(text: Column) -> Column:
    """The runs of Latin letters in a text, A to Z in lower case; none for a missing text."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(RUN), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", LETTERS[:26]))


def vocabulary(occurrences: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough; ``occurrences`` has ``word``."""
    return (occurrences.where(F.char_length("word") >= least_length).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` and letter codes of words of one length, some at a time."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, CELLS_AT_ONCE // int(length))
        for at in range(0, len(places), step):
            part = places[at:at + step]
            codes = np.frombuffer("".join(words[i] for i in part).encode("latin-1"), np.uint8)
            yield part, codes.reshape(len(part), length)


def word_keys(words: list[str]) -> np.ndarray:
    """The 64-bit keys of words."""
    keys = np.zeros(len(words), np.uint64)
    for places, codes in _by_length(words):
        keys[places] = (_VALUE[codes] * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64)
    return keys


def block_and_bits(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a key stands in a filter of ``blocks`` (a power of two): its block and its four bits there."""
    mixed = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    bits = np.zeros_like(mixed)
    for shift in (40, 46, 52, 58):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return (mixed & np.uint64(blocks - 1)).astype(np.int64), bits


def filter_blocks(words: dict[int, int], most_bytes: int = MOST_FILTER_BYTES) -> dict[int, int]:
    """Blocks of the filter of each shard from its number of words; all within ``most_bytes`` as
    long as there is room for the smallest filters."""
    blocks = {shard: max(LEAST_BLOCKS, 1 << (n * BITS_PER_WORD // 64).bit_length()) for shard, n in words.items()}
    while 8 * sum(blocks.values()) > most_bytes and max(blocks.values()) > LEAST_BLOCKS:
        most = max(blocks.values())
        blocks = {shard: n // 2 if n == most else n for shard, n in blocks.items()}
    return blocks


def probable_edits(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and keys of their edits that pass the filters.

    Edits are all deletions, and all replacements by a later letter: every pair of near words is
    found from one of its two sides.
    """
    for places, codes in _by_length(words):
        length = codes.shape[1]
        terms = _VALUE[codes] * _powers(length)
        keys = terms.sum(axis=1, dtype=np.uint64)
        same, shorter = (filters.get(min(n, LONGEST_SHARD)) for n in (length, length - 1))

        def passed(edits: np.ndarray, wanted: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            row, column = np.nonzero(wanted)
            edits = edits[row, column]
            block, bits = block_and_bits(edits, len(shard))
            found = (shard[block] & bits) == bits
            return places[row[found]], edits[found]

        if shorter is not None:
            before = np.cumsum(terms, axis=1, dtype=np.uint64)
            first = np.ones_like(codes, bool)            # of equal neighbours one is deleted
            first[:, 1:] = codes[:, 1:] != codes[:, :-1]
            yield passed(before - terms + (keys[:, None] - before) * _INVERSE, first, shorter)
        if same is not None:
            powers = _powers(length)
            for letter in LETTERS:
                yield passed(keys[:, None] - terms + _VALUE[ord(letter)] * powers, codes < ord(letter), same)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words, each in both directions: ``word, n, other, other_n``.

    ``words`` has different ``word`` of Latin letters (see ``words_of``) and their ``n``.
    """
    spark = words.sparkSession

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = word_keys(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])

    known = materialize(words.select("word", F.col("n").cast("long")).mapInArrow(keyed, "word string, n long, key long"),
                        "vocabulary")
    shard = F.least(F.char_length("word"), F.lit(LONGEST_SHARD))
    sizes = filter_blocks({r[0]: r[1] for r in known.groupBy(shard).count().collect()})

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, shards = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            for one in np.unique(shards):
                block, bits = block_and_bits(keys[shards == one], sizes[one])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), one, np.int32)), pa.array(block),
                                                  pa.array(bits.view(np.int64))], ["shard", "block", "bits"])

    blocks = (known.select("key", shard.alias("shard")).mapInArrow(filled, "shard int, block long, bits long")
              .groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow())
    filters = {one: np.zeros(size, np.uint64) for one, size in sizes.items()}
    shards, places, bits = (blocks[name].to_numpy() for name in ("shard", "block", "bits"))
    for one, bloom in filters.items():
        bloom[places[shards == one]] = bits[shards == one].view(np.uint64)
    shared = spark.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_numpy()
            for at, edits in probable_edits(batch.column(0).to_pylist(), shared.value):
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array(edits.view(np.int64))], ["key", "edit"])

    # words are dealt anew, as a small file would be probed by one task
    edits = (known.select("word", "key").repartition(F.col("key")).mapInArrow(probe, "key long, edit long").distinct())
    one, other = known.toDF("word", "n", "key"), known.toDF("other", "other_n", "edit")
    pairs = materialize(edits.join(other, "edit").join(one, "key").where(F.levenshtein("word", "other", 1) == 1)
                        .select("word", "n", "other", "other_n"), "near-words")
    return pairs.unionByName(pairs.toDF("other", "other_n", "word", "n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word, form``, no circles) with the ``root`` that each word's forms lead to.

    Each round doubles the steps that are known, so a handful of rounds follows any chain.
    """
    known = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("__next"))
        step = materialize(known.join(further, "root", "left").select("word", F.coalesce("__next", "root").alias("root"),
                                                                     F.col("__next").isNotNull().alias("moved")), "roots")
        known = step.select("word", "root")
        if step.where("moved").isEmpty():
            return forms.join(known, "word")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group a vocabulary (``word, n``) by spelling: ``word, form, root, n, n_near, form_n``.

    A word's ``form`` is its most frequent near word (of equally frequent ones the first in
    code-point order), if that is at least twice as frequent as the word itself.  ``root`` is where
    the forms lead, the word itself if it has none.  ``n_near`` counts all near words.
    An empty vocabulary gives no rows.
    """
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = (near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.when(-F.col("best.rank") >= 2 * F.col("n"), F.struct(
                F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("best")))
    near = materialize(near.select("word", "n_near", "best.form", "best.form_n"), "near-counts")
    rooted = with_roots(near.where("form IS NOT NULL").select("word", "form")).select("word", "root")
    return (words.join(near, "word", "left").join(rooted, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), F.col("n").cast("long").alias("n"),
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
