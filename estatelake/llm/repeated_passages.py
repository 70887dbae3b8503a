"""Remove passages that occur more than once in a corpus, found by sorting suffixes.

Sorting every suffix of a large corpus would move it many times over.  Any two equal strings of
400 bytes have a common landmark, though: the 200-byte piece with the smallest hash among those
inside them.  Only the texts around landmarks are sorted, and only those of landmarks that occur
more than once with different surroundings; equal surroundings are counted.

Landmarks with the same 200 bytes form a class.  Its members are sorted by what follows and, read
backwards, by what comes before: a multikey quicksort orders them by their first bytes, and blind
tries order those that share more.  The common lengths of neighbours in both orders tell exactly
which strings of 400 bytes around a landmark occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from estatelake.llm.common import read_table
from estatelake.operators.stats import materialize

LENGTH = 400                  # bytes of a repeated string
PIECE = LENGTH // 2           # bytes of a landmark
SIDE = LENGTH - PIECE         # bytes around it that decide
SHALLOW_WORDS = 2             # 8-byte words that the multikey sort compares
MEMBERS_AT_ONCE = 50_000
CROWDED = 200_000             # members of a class that are counted by hashes in Spark instead

_RANDOM = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16              # positions hashed with one table of powers


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _BLOCK + PIECE), _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` bytes from every position of an array of bytes."""
    out = []
    for at in range(0, len(data) - PIECE + 1, _BLOCK):
        part = data[at:at + _BLOCK + PIECE - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_RANDOM[part] * _UP[:len(part)], dtype=np.uint64)])
        value = (sums[PIECE:] - sums[:-PIECE]) * _DOWN[:len(part) - PIECE + 1]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        out.append(value ^ (value >> np.uint64(29)))
    return np.concatenate(out)


def landmarks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the smallest piece of every ``LENGTH`` bytes, ties included."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, width = piece_hashes(np.frombuffer(text, np.uint8)), LENGTH - PIECE + 1
    rows = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(hashes)] = hashes
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(hashes) - width + 1
    least = np.minimum(behind[:count], ahead[width - 1:width - 1 + count])
    chosen = least[np.concatenate([[True], least[1:] != least[:-1]])]
    at = np.flatnonzero(np.isin(hashes, chosen))
    return at, hashes[at]


def trie_order(rows: list[bytes]) -> list[int]:
    """The order of equally long strings by a blind trie.

    A node knows only where its strings first differ.  A new string follows the bytes at those
    places to some leaf, is compared with it once, and branches off where the two differ.
    """
    numbers, bits = [int.from_bytes(row) for row in rows], 8 * len(rows[0])
    root = [0]                                         # a leaf lists equal strings
    for i in range(1, len(rows)):
        row, node = rows[i], root
        while isinstance(node, tuple):
            node = node[1].get(row[node[0]]) or next(iter(node[1].values()))
        other = node[0]
        difference = numbers[i] ^ numbers[other]
        if not difference:
            node.append(i)
            continue
        place, above, node = (bits - difference.bit_length()) // 8, None, root
        while isinstance(node, tuple) and node[0] < place:
            above, node = node, node[1][row[node[0]]]
        if isinstance(node, tuple) and node[0] == place:
            node[1][row[place]] = [i]
            continue
        branch = (place, {row[place]: [i], rows[other][place]: node})
        if above is None:
            root = branch
        else:
            above[1][row[above[0]]] = branch
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            todo += [child for _, child in sorted(node[1].items(), reverse=True)]
        else:
            order += node
    return order


def multikey_quicksort(group: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows of words within their groups, and where each run of equal rows starts.

    A part is split into the rows whose current word is below, equal to and above that of its
    middle row; equal ones go on with the next word.  All parts are split at the same time.
    """
    order = np.argsort(group, kind="stable")
    part = np.cumsum(np.append(False, group[order[1:]] != group[order[:-1]]))[:len(order)]
    depth = np.zeros(len(order), np.int64)
    while True:
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(order)])
        sizes = np.diff(np.append(starts, len(order)))
        at = np.flatnonzero((np.repeat(sizes, sizes) > 1) & (depth < words.shape[1]))
        if not len(at):
            return order, starts
        middle = np.repeat(starts + sizes // 2, sizes)[at]
        word, pivot = words[order[at], depth[at]], words[order[middle], depth[at]]
        side = (word >= pivot).astype(np.int64) + (word > pivot)
        moved = np.argsort(3 * part[at] + side, kind="stable")
        order[at], side = order[at[moved]], side[moved]
        depth[at] += side == 1
        part *= 3
        part[at] += side
        part = np.cumsum(np.append(False, part[1:] != part[:-1]))


def deep_shallow_sort(group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte rows within their groups, and the common length of each with the one before
    it (-1 at the start of a group)."""
    words = np.ascontiguousarray(rows[:, :8 * SHALLOW_WORDS]).view(">u8").astype(np.uint64)
    order, starts = multikey_quicksort(group, words)
    for a, b in zip(starts, np.append(starts[1:], len(order))):
        if b - a > 1:
            members = order[a:b]
            order[a:b] = members[trie_order([row.tobytes() for row in rows[members]])]
    common = np.full(len(order), -1)
    if len(order) > 1:
        differs = rows[order[1:]] != rows[order[:-1]]
        common[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
        common[1:][group[order[1:]] != group[order[:-1]]] = -1
    return order, common


def repeated_offsets(group: np.ndarray, before: np.ndarray, after: np.ndarray, n_before: np.ndarray,
                     n_after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of a class, the least and greatest number of bytes before its landmark at
    which a string of ``LENGTH`` bytes starts that another member has too; -1 for none.

    ``before`` holds the bytes before the landmark, nearest first, and ``after`` those behind it;
    ``n_before`` and ``n_after`` say how many of them the text really has.
    """
    n = len(group)
    least, greatest = np.full(n, -1), np.full(n, -1)
    (left, left_common), (right, right_common) = deep_shallow_sort(group, before), deep_shallow_sort(group, after)
    left_class, right_class = np.empty(n, np.int64), np.empty(n, np.int64)
    for offset in range(SIDE + 1):
        left_class[left] = np.cumsum(left_common < offset)
        right_class[right] = np.cumsum(right_common < SIDE - offset)
        fits = np.flatnonzero((n_before >= offset) & (n_after >= SIDE - offset))
        both = left_class[fits] * (n + 1) + right_class[fits]
        ordered = np.sort(both)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.minimum(np.searchsorted(twice, both), len(twice) - 1)
            found = fits[twice[at] == both]
            greatest[found] = offset
            least[found] = np.where(least[found] < 0, offset, least[found])
    return least, greatest


def removed_ranges(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``key, ranges`` of the documents with repeated strings, in one plan with its input.

    ``documents`` has ``key`` (doc_id and a hash of the text) and ``text`` (binary).
    """
    key_type = documents.schema["key"].dataType
    id_type = key_type["doc_id"].dataType.simpleString()
    places = "doc_id {0}, hash long, at long, piece long, around long, n_before int, n_after int".format(id_type)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(2).to_pylist():
                at, piece = landmarks(text)
                around = np.array([xxh64_intdigest(text[max(0, i - SIDE):i + LENGTH], min(i, SIDE))
                                   for i in at.tolist()], np.uint64)
                rows.append((at, piece, around, np.minimum(at, SIDE), np.minimum(len(text) - at - PIECE, SIDE)))
            of = np.repeat(np.arange(len(rows)), [len(row[0]) for row in rows])
            at, piece, around, n_before, n_after = map(np.concatenate, zip(*rows)) if rows else [np.zeros(0, int)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)), pa.array(at.astype(np.int64)),
                 pa.array(piece.view(np.int64)), pa.array(around.view(np.int64)), pa.array(n_before.astype(np.int32)),
                 pa.array(n_after.astype(np.int32))],
                ["doc_id", "hash", "at", "piece", "around", "n_before", "n_after"])

    marked = materialize(documents.select("key.doc_id", "key.hash", "text").mapInArrow(mark, places), "landmarks")
    # most landmarks occur once and take no further part
    several = materialize(marked.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select("piece"),
                          "repeated-pieces")             # a written side lets Spark split a crowded piece
    marked = materialize(marked.join(several, "piece"), "repeated-landmarks")
    # the columns of one group's first row belong together, and any row will do
    members = marked.groupBy("piece", "around").agg(F.count("*").alias("n"), *(
        F.first(name).alias(name) for name in ("doc_id", "hash", "at", "n_before", "n_after")))
    classes = members.groupBy("piece").agg(F.count("*").alias("members"))
    known = members.where("n > 1").select("piece", "around", (SIDE - F.col("n_after")).alias("least"),
                                          F.col("n_before").alias("greatest"))
    wanted = (members.join(classes.where("members > 1"), "piece")
              .groupBy(F.struct("doc_id", "hash").alias("key"))
              .agg(F.collect_list(F.struct("at", "piece", "around", (F.col("n") == 1).alias("single"),
                                           (F.col("members") > crowded).alias("crowded"))).alias("places")))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                rows = [{**place, "before": text[max(0, place["at"] - SIDE):place["at"]][::-1],
                         "after": text[place["at"] + PIECE:place["at"] + LENGTH]} for place in found]
                yield pa.RecordBatch.from_pylist(rows, schema=SURROUNDINGS)

    around = (documents.join(wanted, "key").select("text", "places")
              .mapInArrow(surroundings, "piece long, around long, single boolean, crowded boolean, "
                                        "before binary, after binary"))
    compared = (around.where("NOT crowded").repartition("piece").sortWithinPartitions("piece")
                .mapInArrow(_compare, "piece long, around long, least int, greatest int"))
    results = known.unionByName(compared).unionByName(_count_windows(around.where("crowded")))
    start, end = F.col("at") - F.col("greatest"), F.col("at") - F.col("least") + LENGTH
    return (marked.join(results.where("least <= greatest"), ["piece", "around"])
            .groupBy(F.struct("doc_id", "hash").alias("key"))
            .agg(F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias("ranges")))


SURROUNDINGS = pa.schema([("piece", pa.int64()), ("around", pa.int64()), ("single", pa.bool_()),
                          ("crowded", pa.bool_()), ("before", pa.binary()), ("after", pa.binary())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts whole classes, many at a time; rows come ordered by ``piece``."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= MEMBERS_AT_ONCE:
            table = pa.Table.from_batches(held)
            piece = table["piece"].to_numpy()
            cut = int(np.searchsorted(piece, piece[-1]))          # the last class may go on
            if cut:
                yield _compared(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
            rows = table.num_rows - cut
    if rows:
        yield _compared(pa.Table.from_batches(held))


def _compared(table: pa.Table) -> pa.RecordBatch:
    def padded(name: str) -> tuple[np.ndarray, np.ndarray]:
        values = table[name].to_pylist()
        data = b"".join(value.ljust(SIDE, b"\0") for value in values)
        return np.frombuffer(data, np.uint8).reshape(-1, SIDE), np.array([len(value) for value in values])

    (before, n_before), (after, n_after) = padded("before"), padded("after")
    piece = table["piece"].to_numpy()
    least, greatest = repeated_offsets(piece, before, after, n_before, n_after)
    found = (least >= 0) & table["single"].to_numpy()
    return pa.RecordBatch.from_arrays(
        [pa.array(piece[found]), pa.array(table["around"].to_numpy()[found]), pa.array(least[found].astype(np.int32)),
         pa.array(greatest[found].astype(np.int32))], ["piece", "around", "least", "greatest"])


def _count_windows(around: DataFrame) -> DataFrame:
    """The same result for classes too large to sort in one task: every string of ``LENGTH``
    bytes around the landmark is hashed and counted."""
    offsets = F.sequence(SIDE - F.length("after"), F.length("before"))
    windows = (around.where(F.length("before") + F.length("after") >= SIDE)
               .select("piece", "around", "single", "before", "after", F.explode(offsets).alias("offset"))
               .select("piece", "around", "single", "offset", F.xxhash64(
                   F.expr("substring(before, 1, offset)"), F.expr(f"substring(after, 1, {SIDE} - offset)")).alias("window")))
    repeated = windows.groupBy("piece", "offset", "window").agg(F.count("*").alias("n")).where("n > 1")
    return (windows.where("single").join(repeated, ["piece", "offset", "window"]).groupBy("piece", "around")
            .agg(F.min("offset").alias("least"), F.max("offset").alias("greatest")))


def remove_repeated(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Take out every byte that a string of 400 bytes covers which also starts anywhere else.

    ``documents`` has ``doc_id, text``.  All texts are judged as they came, copies and passages
    within one text included, and no match crosses from one text into another.  Returns for each
    row ``doc_id, n_bytes, n_removed, n_spans`` and ``kept`` (binary).  A missing text is empty.
    Classes of over ``crowded`` members are spread over many tasks.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"),
                             F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, at, removed, spans = [], 0, 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                    if start > at or not spans:
                        kept.append(text[at:start])
                        spans += 1
                    removed += max(0, end - max(start, at))
                    at = max(at, end)
                rows.append((len(text), removed, spans, b"".join([*kept, text[at:]])))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(removed_ranges(texts, crowded), "key", "left").select("key.doc_id", "text", "ranges")
            .mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the ``documents`` table: ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256``."""
    return (remove_repeated(read_table(spark, folder, "documents"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
