"""Token ids of a corpus in files of packed 64-bit words.

A file is a Parquet file whose rows are blocks of whole documents.  The ids of a block stand in
64-bit words in the manner of Simple-8b: the top four bits select how many ids the other sixty
hold, and how wide they are.  An id too wide for its place is written as all ones there, and its
value follows in the block's list of escapes.  Every block carries the lengths of its documents
and its number of ids, so that blocks are found and decoded on their own, each by a few array
operations.

The documents are ordered by id over all files: a file covers a range of ids and a block a
range within it.  Sums over the blocks' counts give the position of every document among all ids.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelake.llm.common import read_table
from estatelake.session import run_dir

# ids in a word and bits of each, by selector
SELECTORS = ((60, 1), (20, 3), (12, 5), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15))
SPACE = r"[^\S\x1c-\x1f]"      # white space as the tokenizer sees it
CHUNK = re.compile(rf"{SPACE}*[\S\x1c-\x1f]+|{SPACE}+")
SEVERAL_SPACES = re.compile(rf"{SPACE} ")
ID = attrgetter("id")
ONE_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")
TAIL = ".,;:!?#%*&$"          # marks that are tokens of their own after a letter
LETTERS_END = "\u0530"        # before it: Latin, Greek and Cyrillic, whose letters no longer change
KNOWN_CHUNKS = 250_000        # chunks whose ids a worker keeps at a time, some 50 MB
BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids (unsigned, 32 bits) as 64-bit words and the list of escaped ids."""
    n = len(ids)
    wide = ids >= (1 << SELECTORS[-1][1]) - 1
    plain = np.concatenate([np.where(wide, 0, ids), np.zeros(SELECTORS[0][0], ids.dtype)])
    choice = np.full(n, len(SELECTORS) - 1, np.int8)
    for selector in reversed(range(len(SELECTORS) - 1)):
        count, bits = SELECTORS[selector]
        too_wide = np.concatenate([[0], np.cumsum(plain >= (1 << bits) - 1, dtype=np.int32)])
        choice[too_wide[count:n + count] == too_wide[:n]] = selector
    steps, begins, at = np.array([c for c, _ in SELECTORS])[choice].tolist(), [], 0
    while at < n:
        begins.append(at)
        at += steps[at]
    begins = np.array(begins, np.int64)
    selectors = choice[begins]
    words = selectors.astype(np.uint64) << np.uint64(60)
    filled = np.concatenate([wide, np.zeros(SELECTORS[0][0], bool)])
    for selector, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(selectors == selector)
        for i in range(count) if len(own) else ():
            at_ = begins[own] + i
            value = np.where(filled[at_], (1 << bits) - 1, plain[at_]).astype(np.uint64)
            words[own] |= value << np.uint64(i * bits)
    return words, ids[wide].astype(np.uint32)


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` wrote."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in SELECTORS])[selectors]
    begins = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint32)
    escaped = np.zeros(len(ids), bool)
    for selector, (count, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(selectors == selector)
        for i in range(count) if len(own) else ():
            value = (words[own] >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)
            ids[begins[own] + i] = value
            escaped[begins[own] + i] = value == (1 << bits) - 1
    ids[escaped] = escapes
    return ids[:n]


class ChunkIds(dict):
    """The ids of text chunks (little-endian unsigned 32-bit integers), found when first asked
    for.  ``before`` stands before every chunk that is asked for."""

    def __init__(self, tokenizer: Tokenizer, before: str = "", bare: ChunkIds | None = None):
        super().__init__()
        self.tokenizer, self.before, self.bare = tokenizer, before, self if bare is None else bare
        as_bytes = lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]
        self.start = as_bytes(before) if before else ""
        self.letters = {code: as_bytes(chr(code)) for code in range(ord(LETTERS_END)) if chr(code).isalpha()}

    def __missing__(self, chunk: str) -> bytes:
        stem = chunk.rstrip(TAIL)
        if stem.isalpha() and (stem.isascii() or max(stem) < LETTERS_END):
            if stem != chunk:
                ids = self[stem] + self.bare[chunk[len(stem):]]
            else:      # a single piece for the model, which is several times faster than the whole way
                piece = self.start + (stem if stem.isascii() else stem.translate(self.letters))
                ids = array("I", map(ID, self.tokenizer.model.tokenize(piece))).tobytes()
        elif line := ONE_LINE_END.search(chunk):
            # such a pair of words hardly comes again, so it is not kept
            return self[chunk[:line.start()]] + self.bare["\n"] + self.bare[chunk[line.end():]]
        else:
            ids = array("I", self.tokenizer.encode(self.before + chunk, add_special_tokens=False).ids).tobytes()
        self[chunk] = ids
        return ids


class ChunkEncoder:
    """Encodes whole texts with a byte-level tokenizer, each different chunk only once.

    A chunk is white space with what follows it up to the next white space.  The tokenizer
    splits texts there in any case, as it does between a letter and the marks that end a chunk,
    so the ids of the parts are those of the text.  A line end between two words parts them too.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.chunks = ChunkIds(self.tokenizer)
        self.after_space = ChunkIds(self.tokenizer, " ", self.chunks)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self.after_space) + len(self.chunks) > KNOWN_CHUNKS:
            self.after_space.clear()
            self.chunks.clear()
        if SEVERAL_SPACES.search(text):
            return b"".join(map(self.chunks.__getitem__, CHUNK.findall(text)))
        first, *rest = text.split(" ")
        return self.chunks[first] + b"".join(map(self.after_space.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> ChunkEncoder:
    """The worker's encoder, which keeps what it has learnt from one task to the next."""
    return ChunkEncoder(tokenizer_json)


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode ``documents`` (``doc_id, text``) in ascending order of ``doc_id`` and write them.

    Every document ends with ``end_id``; a missing or empty text is that id alone.  Missing ids
    come first, and rows with one id are ordered by their texts.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(tokenizer_json), np.array([end_id], "<u4").tobytes()
        part, block, names, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            words, escapes = pack(ids)
            values = {"part": part, "block": block, "n_ids": len(ids), "doc_ids": names,
                      "lengths": [len(t) // 4 for t in texts], "words": words.astype("<u8").tobytes(),
                      "escapes": escapes.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([values], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("block", pa.int64()), ("n_ids", pa.int64()),
                ("doc_ids", pa.list_(batch.schema.field(0).type)), ("lengths", pa.list_(pa.int64())),
                ("words", pa.binary()), ("escapes", pa.binary())])
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names.append(name)
                texts.append(encoder.encode(text) + end)
                size += len(texts[-1])
                if size >= 4 * BLOCK_IDS:
                    yield row()
                    block, names, texts, size = block + 1, [], [], 0
        if names:
            yield row()

    (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"part int, block long, n_ids long, doc_ids array<{kind}>, lengths array<long>, "
                         "words binary, escapes binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids`` (little-endian unsigned
    32-bit integers), where ``start`` counts the ids of all documents before it."""
    return _decoded(spark, path, "ids binary", lambda ids: ids)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the ids' checksum ``ids_crc32`` in their place."""
    return _decoded(spark, path, "ids_crc32 long", zlib.crc32)


def _decoded(spark: SparkSession, path: str, column: str, of_ids) -> DataFrame:
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    name = column.split()[0]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["doc_ids"]).to_pylist()):
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u4"),
                             row["n_ids"]).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                values = [of_ids(ids[4 * a:4 * b]) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array([row["part"]] * len(ends), pa.int32()),
                     pa.array([row["block"]] * len(ends), pa.int64()), pa.array(ends - lengths),
                     pa.array(lengths), pa.array(values)],
                    ["doc_id", "part", "block", "in_block", "n_tokens", name])

    documents = blocks.mapInArrow(
        decode, f"doc_id {kind}, part int, block long, in_block long, n_tokens long, {column}")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("before")))
    in_part = F.sum("n_ids").over(before.partitionBy("part").orderBy("block"))
    begins = (blocks.select("part", "block", "n_ids").join(parts, "part")
              .select("part", "block", (F.col("before") + F.coalesce(in_part, F.lit(0))).alias("begin")))
    return (documents.join(begins, ["part", "block"])
            .select("doc_id", (F.col("begin") + F.col("in_block")).alias("start"), "n_tokens", name))


def token_ids_of_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of the ``documents`` table and read them back: ``doc_id, start,
    n_tokens, ids_crc32``.  ``tokenizer`` is a tokenizer file; by default ``byte_bpe_50k.json``
    of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_text(tokenizer))
    return token_checksums(spark, path)


def tokenizer_text(tokenizer: str | None = None) -> str:
    """The contents of a tokenizer file."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
