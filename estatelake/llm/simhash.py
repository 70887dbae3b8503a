"""Near-duplicate documents by SimHash fingerprints that are compared in bit slices.

A fingerprint has a bit set where over half the hashes of the document's shingles have it.
Two fingerprints that differ in at most ``radius`` bits agree on all but ``radius`` of
``radius + 6`` bands, so every choice of bands to leave out gives a key under which such
neighbours meet.  A key fixes so many bits that at most ``2 ** free bits`` (65,536 for radius 2)
different fingerprints can share it, whatever the data: no group outgrows a task.  Copies share
one fingerprint and are compared once.

Within sorted keys the fingerprints lie as bit planes: word ``j`` of plane ``b`` holds bit ``b``
of 64 neighbouring fingerprints.  All fingerprints are compared at once with those some places
further on; differing bits are added up by carry-save counters, and words of 64 comparisons are
abandoned once all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from estatelake.llm.common import read_table
from estatelake.llm.components import connected_components
from estatelake.operators.stats import materialize

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The SimHash of a UTF-8 text: A-Z lower-cased, words parted by ASCII white space,
    repeated shingles counted each time.  A shorter text is one shingle; no word gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    count = len(words) - n + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        some = hashes[at:at + SHINGLES_AT_ONCE]
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed long) for every row; a missing text counts
    as empty."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text or b"", words_per_shingle)
                               for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(of_batches, f"doc_id {kind}, fingerprint long"))


def band_masks(radius: int) -> list[int]:
    """Masks that leave out ``radius`` of ``radius + 6`` bands, as signed longs."""
    bands = np.array_split(np.arange(BITS), radius + 6)
    masks = []
    for left_out in combinations(bands, radius):
        free = sum(1 << int(bit) for band in left_out for bit in band)
        masks.append(~free & 0xFFFFFFFFFFFFFFFF)
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _planes(bits: np.ndarray) -> np.ndarray:
    """Rows of 0/1 values packed to 64-bit words, with one spare word at the end."""
    packed = np.packbits(bits, axis=1, bitorder="little")
    words = packed.shape[1] // 8 + 2
    out = np.zeros((len(bits), words * 8), np.uint8)
    out[:, :packed.shape[1]] = packed
    return out.view(np.uint64)


def _shifted(planes: np.ndarray, at: np.ndarray, places: int) -> np.ndarray:
    """Words ``at`` of the planes moved down by ``places`` bits."""
    word, bit = divmod(places, 64)
    last = planes.shape[-1] - 1
    low = planes[..., np.minimum(at + word, last)] >> np.uint64(bit)
    if not bit:
        return low
    return low | (planes[..., np.minimum(at + word + 1, last)] << np.uint64(64 - bit))


def _near(planes: np.ndarray, at: np.ndarray, valid: np.ndarray, places: int,
          radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and their bits where fingerprints ``places`` apart differ in at most ``radius`` bits."""
    counters = [np.zeros(len(at), np.uint64) for _ in range((radius + 1).bit_length())]
    over = ~valid
    for number, plane in enumerate(planes):
        carry = plane[at] ^ _shifted(plane, at, places)
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        exceeds, equal = np.zeros_like(over), np.full_like(over, FULL)
        for i in reversed(range(len(counters))):
            if (radius >> i) & 1:
                equal &= counters[i]
            else:
                exceeds |= equal & counters[i]
                equal &= ~counters[i]
        over |= exceeds
        if number % 8 == 7:
            open_ = over != FULL
            if not open_.all():
                at, over, counters = at[open_], over[open_], [c[open_] for c in counters]
            if not len(at):
                break
    return at, ~over


def link_runs(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``values`` within ``radius`` bits whose ``keys`` are equal; equal keys adjoin.

    Only pairs that join two so far separate groups are returned, so a run of ``n`` gives fewer
    than ``n`` pairs and no link between groups is lost.
    """
    n = len(values)
    run = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])]) if n else np.zeros(0, np.int64)
    sizes = np.bincount(run) if n else np.zeros(0, np.int64)
    left = (np.cumsum(sizes)[run] - np.arange(n) - 1) if n else run
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    bits = bits[(bits != bits[:, :1]).any(axis=1)] if n else bits
    starts = np.cumsum(sizes) - sizes
    planes, group, found = _planes(np.ascontiguousarray(bits)), np.arange(n), []
    for places in range(1, int(left.max(initial=0)) + 1):
        valid = _planes((left >= places)[None, :])[0]
        at = np.flatnonzero(valid)
        at, near = _near(planes, at, valid[at], places, radius)
        lanes = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(-1, 64)
        word, bit = np.nonzero(lanes)
        first = at[word] * 64 + bit
        for i in first[group[first] != group[first + places]]:
            a, b = group[i], group[i + places]
            if a != b:
                members = group[starts[run[i]]:starts[run[i]] + sizes[run[i]]]
                members[members == max(a, b)] = min(a, b)
                found.append((i, i + places))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return values[pairs[:, 0]], values[pairs[:, 1]]


def near_fingerprints(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` between different fingerprints of the column ``fingerprint``, enough to
    connect all that a chain of steps of at most ``radius`` bits connects."""
    masks = F.array(*[F.lit(mask) for mask in band_masks(radius)])
    keyed = (distinct.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
             .select("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
             .repartition("choice", "key").sortWithinPartitions("choice", "key", "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for columns in _with_end(batches):
            choice, key, value = (np.concatenate(pair) for pair in zip(held, columns)) if columns else held
            change = (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])
            cut = int(np.flatnonzero(change)[-1]) + 1 if columns and change.any() else 0 if columns else len(key)
            held = [choice[cut:], key[cut:], value[cut:]]
            run = np.concatenate([[0], np.cumsum(change[:max(cut - 1, 0)])])[:cut]
            several = (np.bincount(run) > 1)[run] if cut else np.zeros(0, bool)
            a, b = link_runs(run[several], value[:cut][several], radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return keyed.mapInArrow(link, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray] | None]:
    """The columns of each batch as 64-bit numbers, then None."""
    for batch in batches:
        yield [column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns]
    yield None


def near_duplicate_groups(documents: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest id that can be reached over fingerprints at most ``radius``
    bits apart, the document's own included.  Texts without a word have fingerprint 0 and link
    like any other; a missing id never names a component unless no member has one.
    """
    marked = materialize(fingerprints(documents, words_per_shingle), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    reached = connected_components(near_fingerprints(distinct.select("fingerprint"), radius))
    groups = (distinct.join(reached, distinct["fingerprint"] == reached["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")


def fingerprint_text(column: str = "fingerprint") -> F.Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the ``documents`` table."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), words_per_shingle=3, radius=2)
    return groups.withColumn("fingerprint", fingerprint_text())
