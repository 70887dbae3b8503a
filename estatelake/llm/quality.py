"""Quality scores by a vote of the nearest labelled documents in a latent-semantic space.

A document is a bag of terms: the shapes of its words (letters and digits collapsed, so that
``Of%%%`` and ``The%%%`` share one term), its common words, and graded marks for repetition and
layout.  Weighted by rarity and projected on the strongest directions of the labelled sample,
every document becomes a short vector.  The labelled vectors are broadcast: their number is a
parameter, whatever the corpus holds.  Each batch of documents is compared with all of them by
blocked matrix products, exactly, and the closest ones vote with their similarity as weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.common import id_remainder, read_table, training_labels
from estatelake.operators.stats import materialize

SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b
              for b in range(256))
RUNS = re.compile(rb"a{2,}|A{2,}|0{2,}")
BLOCK = 512                   # documents compared with all labelled vectors at once


def terms(text: str | None) -> Counter:
    """Counts of the terms of one whole text; an empty text has only its marks."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    shapes = RUNS.sub(lambda m: m[0][:1], data.translate(SHAPE)).split()
    bag = Counter(shapes)
    bag.update(w for w in words if len(w) < 5)
    n = max(len(words), 1)
    lines = data.split(b"\n")
    marks = {b"same word again": sum(map(eq, words, words[1:])) / n,
             b"different words": len(set(words)) / n ** 0.9,
             b"different lines": len(set(lines)) / len(lines),
             b"letters": sum(map(len, words)) / n / 12,
             b"words in a line": min(n / len(lines) / 100, 1.0)}
    for name, value in marks.items():
        bag[b"%s: %d" % (name, round(min(value, 1.5) * 8))] = max(n // 4, 1)
    return bag


@dataclass
class NeighbourVote:
    """Labelled vectors of unit length and what is needed to place a text among them."""

    place: dict[bytes, int]
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vectors_of(self, bags: list[Counter]) -> np.ndarray:
        known = [[(self.place[t], n) for t, n in bag.items() if t in self.place] for bag in bags]
        return unit_rows(weighted([tuple(zip(*found)) or ((), ()) for found in known], self.rarity) @ self.directions)

    def vote(self, texts: list[str | None]) -> np.ndarray:
        """The share of label 1 among each text's nearest neighbours, weighted by similarity."""
        scores = np.empty(len(texts))
        for at in range(0, len(texts), BLOCK):
            near = self.vectors_of([terms(t) for t in texts[at:at + BLOCK]]) @ self.vectors.T
            k = min(self.neighbours, near.shape[1])
            least = np.partition(near, near.shape[1] - k, axis=1)[:, near.shape[1] - k]
            row, best = np.nonzero(near >= least[:, None])      # ties at the edge vote too
            weight = np.maximum(near[row, best], 0) ** 8 + 1e-9
            votes = np.bincount(row, weight * self.labels[best]) / np.bincount(row, weight)
            scores[at:at + BLOCK] = votes
        return np.clip(scores, 0, 1)


def weighted(bags: Sequence[tuple[Sequence[int], Sequence[int]]], rarity: np.ndarray) -> np.ndarray:
    """Damped shares of the known terms times their rarity, one row for each bag (places of the
    terms and their counts)."""
    out = np.zeros((len(bags), len(rarity)), np.float32)
    for row, (places, counts) in zip(out, bags):
        if len(places):
            row[np.asarray(places)] = np.sqrt(np.asarray(counts) / sum(counts))
    return out * rarity


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def fit_vote(bags: Sequence[tuple[Sequence[int], Sequence[int]]], labels: Sequence[int], spread: dict[bytes, int],
             dimensions: int = 64, neighbours: int = 25) -> NeighbourVote:
    """Latent-semantic vectors of a labelled sample: the strongest directions of its term table.

    ``spread`` holds the known terms in the order of their places, each with the number of bags that
    have it.
    """
    rarity = np.log((1 + len(bags)) / (1 + np.array(list(spread.values())))).astype(np.float32) + 0.1
    table = weighted(bags, rarity)
    strength, directions = np.linalg.eigh(table.T @ table)
    directions = directions[:, np.argsort(-strength)[:dimensions]].astype(np.float32)
    return NeighbourVote({term: i for i, term in enumerate(spread)}, rarity, directions, unit_rows(table @ directions),
                         np.array(labels, np.float32), neighbours)


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = 6_000,
                  most_terms: int = 2048) -> DataFrame:
    """``doc_id, score`` for every row of ``documents`` (``doc_id, text``).

    ``labels`` has ``doc_id, label``; at most ``training_rows`` of them, chosen by a hash of the
    id, become the broadcast neighbours.  Only their counts of the ``most_terms`` most widespread
    terms reach the driver, however long the texts are.  Without a labelled document every score
    is 0.5.
    """
    @F.pandas_udf("array<struct<term: binary, n: int>>")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"term": term, "n": n} for term, n in terms(text).items()])

    spark = documents.sparkSession
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", counted("text").alias("bag"))
    counts = (materialize(sample.withColumn("row", F.monotonically_increasing_id()), "labelled-terms")
              .select("row", "label", F.inline("bag")))
    spread = {bytes(row["term"]): row["spread"] for row in counts.groupBy("term").agg(F.count("*").alias("spread"))
              .orderBy(F.desc("spread"), "term").limit(most_terms).collect()}
    if not spread:
        return documents.select("doc_id", F.lit(0.5).alias("score"))
    places = spark.createDataFrame([(bytearray(term), i) for i, term in enumerate(spread)], "term binary, place int")
    known = F.when(F.col("place").isNotNull(), F.struct("place", "n"))
    bags = (counts.join(F.broadcast(places), "term", "left").groupBy("row", "label")
            .agg(F.array_sort(F.collect_list(known)).alias("bag")).orderBy("row")
            .select("label", "bag.place", "bag.n").toPandas())
    model = spark.sparkContext.broadcast(fit_vote(list(zip(bags["place"], bags["n"])), bags["label"].tolist(), spread))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.vote(texts.tolist()))

    return documents.select("doc_id", score("text").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    A third of the labelled documents (by a checksum of the id) is held out of training.
    """
    labels = training_labels(read_table(spark, folder, "labels"), "quality")
    scores = score_quality(read_table(spark, folder, "documents"),
                           labels.where(id_remainder(F.col("doc_id"), 3) != 1))
    return scores.select("doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
