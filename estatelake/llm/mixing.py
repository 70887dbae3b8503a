"""Mix the documents of several sources to target weights by a low-discrepancy schedule.

Every source's documents are shuffled by a hash and laid end to end as one stream of words,
repeated as often as its target needs and cut into blocks of equal length.  A schedule of slots
says which source gives the next block: slot ``k`` takes the point ``frac(k / golden ratio)``,
and the source whose interval of cumulative weights holds that point gives its next block.  The
points fill the unit interval evenly at every length, so each stretch of the mix, not only the
whole, is close to the target weights.

Everything is a Spark SQL plan.  Ranks within a source come from counts per chunk of slots and
running sums per range of documents, so no source, however large, is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.llm.common import read_table
from estatelake.operators.stats import materialize, ordered_cumsum

WORD = r"[^\x20\x09-\x0D]+"
INVERSE_GOLDEN_RATIO = 0.6180339887498949
CELLS = 4096          # equal cells of the unit interval that match points with sources
CHUNK = 65536         # slots ranked together


def word_count(text) -> F.Column:
    """Number of runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   most_repeats: float = 3) -> DataFrame:
    """Words that each source should give: ``source, source_size, target, source_no, words``.

    Sources take ``weights`` in turn in code point order, a missing source last, and share the
    sum of all sizes.  A target stops at ``most_repeats`` times the source's size; what it
    cannot take goes to the others by weight.  ``words`` is the target as a whole number.

    The sources are filled in the order in which they reach their limit as the common level
    rises, which needs one pass over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    limited = (totals.withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * float(most_repeats)))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    full = F.col("level") * F.col("weight") >= F.col("most")
    common = F.max(F.when(~full, F.col("level"))).over(everything)
    return (limited.withColumn("level", level)
            .withColumn("target", F.when(full, F.col("most")).otherwise(common * F.col("weight")))
            .select("source", "source_size", "target", "source_no",
                    F.round("target").cast("long").alias("words")))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The order in which sources give their blocks: ``slot, source_no, block``.

    ``block`` counts the blocks of a source from 0.  The points give each source its share to
    within a few slots; surplus slots fall away and missing ones follow at the end.
    """
    need = F.ceil(F.col("words") / block_words)
    shares = targets.where("words > 0").select("source_no", need.alias("blocks"))
    upto = F.sum("blocks").over(Window.orderBy("source_no"))
    total = F.sum("blocks").over(Window.partitionBy())
    parts = shares.select("source_no", "blocks", total.alias("slots"),
                          ((upto - F.col("blocks")) / total).alias("low"), (upto / total).alias("high"))
    cells = parts.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))

    # k / golden ratio is added up from two parts so that large k keep their decimals
    chunk_step = (CHUNK * INVERSE_GOLDEN_RATIO) % 1
    chunks = (shares.agg(F.sum("blocks").alias("slots"))
              .select(F.explode(F.sequence(F.lit(0), F.floor(F.col("slots") / CHUNK))).alias("chunk"), "slots")
              .repartition("chunk"))
    points = (chunks.select("chunk", "slots", F.explode(F.sequence(F.lit(0), F.lit(CHUNK - 1))).alias("i"))
              .select("chunk", (F.col("chunk") * CHUNK + F.col("i")).alias("slot"), "slots",
                      ((F.col("chunk") * chunk_step + F.col("i") * INVERSE_GOLDEN_RATIO) % 1).alias("point"))
              .where("slot < slots").drop("slots")
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    drawn = (points.join(cells, "cell").where("point >= low AND point < high")
             .select("chunk", "slot", "source_no"))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = (drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    in_chunk = Window.partitionBy("source_no", "chunk").orderBy("slot")
    ranked = (drawn.withColumn("rank", F.row_number().over(in_chunk) - 1)
              .join(counts.select("source_no", "chunk", "before"), ["source_no", "chunk"])
              .select("slot", "source_no", (F.col("before") + F.col("rank")).alias("block")))
    kept = ranked.join(shares, "source_no").where("block < blocks").select("slot", "source_no", "block")
    given = counts.groupBy("source_no").agg(F.sum("n").alias("given"))
    rest = (parts.join(given, "source_no", "left").na.fill(0, ["given"]).where("given < blocks")
            .select("slots", "source_no", F.explode(F.sequence("given", F.col("blocks") - 1)).alias("block"))
            .select((F.col("slots") + F.col("block")).alias("slot"), "source_no", "block"))
    return kept.unionByName(rest)


def mix_documents(documents: DataFrame, block_words: int = 2048, weights: tuple[float, ...] = (1, 2, 3),
                  most_repeats: float = 3) -> DataFrame:
    """The mix as pieces of documents in the order of their slots.

    ``documents`` needs ``doc_id, source, size`` (words).  Returns for every piece ``doc_id,
    size, source, source_size, target, stream_start`` (where the document begins in its source's
    shuffled stream), ``slot``, ``first_word`` (in the document) and ``words``.  A document that
    the mix does not take, an empty one included, has one row with ``slot`` NULL and 0 words.
    Repeated rows are documents of their own.  An empty table gives an empty mix.

    The order depends on the rows alone, so reruns agree.
    """
    sizes = materialize(documents.select("doc_id", "source", "size"), "mix-sizes")
    targets = materialize(source_targets(sizes, weights, most_repeats), "mix-targets")
    mixed = sizes.withColumn("mark", F.xxhash64(F.lit("mix"), "doc_id", "size"))
    ordered = ordered_cumsum(mixed, ["source", "mark", "doc_id", "size"], "size", "stream_end")
    starts = ordered.groupBy("source").agg(F.min(F.col("stream_end") - F.col("size")).alias("base"))
    sources = targets.join(starts, targets["source"].eqNullSafe(starts["source"])).drop(starts["source"])
    placed = (ordered.join(sources, ordered["source"].eqNullSafe(sources["source"])).drop(sources["source"])
              .withColumn("stream_start", F.col("stream_end") - F.col("size") - F.col("base")))

    # a round is one pass over the source's stream; the last one may stop early
    rounds = F.when((F.col("size") > 0) & (F.col("stream_start") < F.col("words")), F.sequence(
        F.lit(0), F.floor((F.col("words") - F.col("stream_start") - 1) / F.col("source_size"))))
    begin = F.col("round") * F.col("source_size") + F.col("stream_start")
    spans = (placed.withColumn("round", F.explode_outer(rounds))
             .withColumn("begin", begin)
             .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("words"))))
    blocks = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
    pieces = (spans.withColumn("block", F.explode_outer(blocks))
              .withColumn("from", F.greatest("begin", F.col("block") * block_words))
              .withColumn("to", F.least("end", (F.col("block") + 1) * block_words)))
    slots = schedule(targets, block_words)
    return (pieces.join(slots, ["source_no", "block"], "left")
            .select("doc_id", "size", "source", "source_size", "target", "source_no", "stream_start", "slot",
                    (F.col("from") - F.col("begin")).alias("first_word"),
                    F.when(F.col("slot").isNotNull(), F.col("to") - F.col("from"))
                    .otherwise(F.lit(0)).alias("words")))


def taken_words(documents: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of each document: ``doc_id, size, source_size, target, taken``.

    Takes what ``mix_documents`` takes; one row per row of ``documents``.
    """
    pieces = mix_documents(documents, **options)
    whole = (pieces.where("size > 0")
             .groupBy("doc_id", "size", "source", "source_size", "target", "source_no", "stream_start")
             .agg(F.sum("words").alias("taken")))
    empty = pieces.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    columns = ["doc_id", "size", "source", "source_size", "target", "taken"]
    return whole.select(columns).unionByName(empty.select(columns))


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document of the ``documents`` table."""
    documents = read_table(spark, folder, "documents")
    return taken_words(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                       ).drop("source")
