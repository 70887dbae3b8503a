"""From raw documents to the token files of a training mix, in five stages.

Toxic documents go, one document of each group of near-duplicates stays, documents with benchmark
passages go, the sources are mixed to their target weights, and the mix is written as token ids.
Every stage is written to the shared folder and read again by the next one, so a lost executor or
a failed stage costs no earlier work.

Documents are told apart by their id and a hash of their text.  Missing texts are empty texts;
empty tables pass through.  Columns besides ``doc_id, text, source`` are kept up to the last
stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.common import read_table, training_labels
from estatelake.llm.decontamination import contamination
from estatelake.llm.mixing import taken_words, word_count
from estatelake.llm.simhash import near_duplicate_groups
from estatelake.llm.token_files import token_checksums, tokenizer_text, write_token_files
from estatelake.llm.toxicity import fit_toxicity
from estatelake.session import run_dir

KEY, VALUE = "__document_key", "__document_value"


def document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("hash"))


def as_text(key: Column) -> Column:
    """A document key as a string.  Joins on it keep the partitioning that later steps need, so
    texts are shuffled once a stage."""
    return F.concat_ws(":", F.coalesce(key["doc_id"].cast("string"), F.lit("")), key["hash"].cast("string"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model of the labelled ones."""
    model = fit_toxicity(docs, training_labels(read_table(spark, sf_dir, "labels"), "toxic"))
    return model.score(docs, VALUE).where(F.col(VALUE) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows are one."""
    groups = near_duplicate_groups(docs.select(document_key().alias("doc_id"), "text"),
                                   words_per_shingle=3, radius=2)
    first = groups.select(as_text(F.col("component_id")).alias(KEY)).distinct()
    return (docs.withColumn(KEY, as_text(document_key())).join(first, KEY, "left_semi")
            .dropDuplicates([KEY]).select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = contamination(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    hit = found.select(as_text(F.col("key")).alias(KEY)).distinct()
    return docs.withColumn(KEY, as_text(document_key())).join(hit, KEY, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number; one that it does
    not take goes."""
    sizes = docs.select(document_key().alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    times = (taken_words(sizes).where("taken > 0").groupBy(as_text(F.col("doc_id")).alias(KEY))
             .agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias(VALUE)))
    return (docs.withColumn(KEY, as_text(document_key())).join(times.where(F.col(VALUE) > 0), KEY)
            .withColumn(VALUE, F.explode(F.sequence(F.lit(1), VALUE))).select(docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and what they hold: ``doc_id, start, n_tokens, ids_crc32``."""
    path = run_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_text())
    return token_checksums(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
