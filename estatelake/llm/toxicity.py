"""Toxicity scores by gradient-boosted trees over a dozen dense features, made into
probabilities by isotonic regression.

The features are densities of insulting words (a short fixed list and a lexicon learnt from the
labelled texts), how many of them stand near a second-person word, and the rates of capitals,
punctuation and disguised spellings.  A document costs one pass over its text; the trees and the
calibration run inside Spark.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.common import id_remainder, read_table, training_labels
from estatelake.operators.stats import materialize

# common insults in English, German, French and Spanish
INSULTS = frozenset("""
    idiot idiots moron morons stupid dumb loser losers scum trash clown clowns disgusting pathetic
    worthless jerk bastard bitch asshole fool garbage ugly hate
    dumm dummkopf trottel arschloch abschaum widerlich
    crétin imbécile abruti connard ordure salaud
    estúpido imbécil tonto basura cabrón asqueroso""".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton "
                          "ta tes vous votre tú ti usted ustedes tus vosotros".split())
NEAR = 5                      # words between an insult and a second-person word
WORD = re.compile(r"[^\W_]+")
MASK = re.compile(r"[@$*#0-9!|+]+(?=[^\W\d_])")
WHITE = re.compile(r"\s")
UNMASK = str.maketrans({"@": "a", "4": "a", "3": "e", "1": "i", "!": "i", "|": "i", "0": "o", "$": "s",
                        "5": "s", "7": "t", "+": "t"})
# columns that stand beside those of the caller for a while
SCORE, FEATURES, RAW, CLASS, MARGIN = (f"__toxicity_{name}" for name in ("score", "features", "raw", "class", "margin"))


def disguised(text: str, words: list[str]) -> list[str]:
    """Words of a lower-cased text as they read once unmasked: letters with digits or symbols
    between them (``id10t``) and four or more single letters in a row (``i d i o t``)."""
    found, end = [], 0
    for mask in MASK.finditer(text):
        at = mask.start()
        if at > end and text[at - 1].isalpha():          # each token is taken once, however long it is
            begin = max(end, 1 + max(text.rfind(white, end, at) for white in " \n\t"))
            white = WHITE.search(text, mask.end())
            end = white.start() if white else len(text)
            found.append("".join(WORD.findall(text[begin:end].translate(UNMASK))))
    single = [i for i, word in enumerate(words) if len(word) == 1]
    for at in range(len(single) - 3):
        if single[at + 3] - single[at] == 3 and (at == 0 or single[at - 1] != single[at] - 1):
            end = at + 3
            while end + 1 < len(single) and single[end + 1] == single[end] + 1:
                end += 1
            found.append("".join(words[single[at]:single[end] + 1]))
    return found


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one whole text; all zero for a missing or empty one."""
    text = text or ""
    small = text.lower()
    words = WORD.findall(small)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
    marks = int(counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum())
    learnt = [] if lexicon.keys().isdisjoint(words) else [i for i, w in enumerate(words) if w in lexicon]
    known = 0 if INSULTS.isdisjoint(words) else sum(w in INSULTS for w in words)
    close = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in learnt)
    plain = disguised(small, words)
    unmasked = sum(w in lexicon or w in INSULTS for w in plain)
    weights = [lexicon[words[i]] for i in learnt]
    n, size = max(len(words), 1), max(len(text), 1)
    return [math.log1p(len(words)), len(learnt) / n, math.log1p(len(learnt)), sum(weights) / n,
            max(weights, default=0.0), known / n, math.log1p(known), close / n, math.log1p(close),
            upper / max(upper + lower, 1), marks / size, int(counts[33]) / size, len(plain) / n,
            math.log1p(unmasked)]


@dataclass
class ToxicityModel:
    """A fitted model; ``rate`` is the score of every text when the labels had only one class."""

    lexicon: dict[str, float]
    rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def features(self, rows: DataFrame) -> DataFrame:
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def of_texts(texts: pd.Series) -> pd.Series:
            return pd.Series([text_features(text, lexicon) for text in texts])

        return rows.withColumn(FEATURES, array_to_vector(of_texts(F.col("text"))))

    def margin(self, rows: DataFrame) -> DataFrame:
        return (self.trees.transform(rows)
                .withColumn(MARGIN, vector_to_array(RAW)[1]).drop(RAW, CLASS, FEATURES))

    def score(self, rows: DataFrame, column: str) -> DataFrame:
        """``rows``, all columns kept, with the calibrated probability in ``column``."""
        if self.trees is None:
            return rows.withColumn(column, F.lit(self.rate))
        scored = self.calibration.transform(self.margin(self.features(rows)))
        return scored.withColumn(column, F.least(F.greatest(SCORE, F.lit(0.0)), F.lit(1.0))) \
            .drop(*({SCORE, MARGIN} - {column}))


def learn_lexicon(rows: DataFrame, most_words: int, least_documents: int = 4) -> dict[str, float]:
    """Words that mark toxic texts, with their log odds: at least e times likelier there."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    totals = rows.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    counts = (rows.select("label", F.explode(words).alias("word")).groupBy("word")
              .agg(F.sum("label").alias("t"), F.count("*").alias("n")).where(F.col("t") >= least_documents))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    best = counts.select("word", odds.alias("odds")).where("odds > 1").orderBy(F.desc("odds"), "word")
    return {row["word"]: row["odds"] for row in best.limit(most_words).collect()}


def fit_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = 20_000,
                 lexicon_words: int = 300) -> ToxicityModel:
    """Fit on at most ``training_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id, label`` (0 or 1).  The lexicon keeps ``lexicon_words`` words.  Three
    quarters of the rows grow the trees and the rest calibrate them.  Labels of one class, or
    none, give a model with one score for all: their share of toxic texts, 0 without labels.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    rows = materialize(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                       .join(F.broadcast(chosen), "doc_id"), "toxicity-training")
    seen = rows.agg(F.avg("label"), F.countDistinct("label")).first()
    if seen[1] < 2:
        return ToxicityModel({}, float(seen[0] or 0.0))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    model = ToxicityModel(learn_lexicon(rows.where(part < 3), lexicon_words), float(seen[0]))
    ready = materialize(model.features(rows.withColumn("part", part)).select("part", "label", FEATURES),
                        "toxicity-features").coalesce(4)
    model.trees = GBTClassifier(featuresCol=FEATURES, labelCol="label", predictionCol=CLASS,
                                maxIter=20, maxDepth=4, stepSize=0.3, seed=7
                                ).setRawPredictionCol(RAW).setProbabilityCol("").fit(ready.where("part < 3"))
    model.calibration = IsotonicRegression(featuresCol=MARGIN, labelCol="label", predictionCol=SCORE
                                           ).fit(model.margin(ready.where("part = 3")))
    return model


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the labelled documents (by a checksum of the id) is held out of training.
    """
    documents = read_table(spark, folder, "documents")
    labels = training_labels(read_table(spark, folder, "labels"), "toxic")
    model = fit_toxicity(documents, labels.where(id_remainder(F.col("doc_id"), 5) != 0))
    return (model.score(documents.select("doc_id", "text"), "score")
            .select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
