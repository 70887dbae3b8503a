"""The pairwise comparison log: rating roll-ups, appends, chain checks and fitted strengths.

Every comparison involves two listings, so most jobs first turn the log into participation
rows (one per listing and comparison) and aggregate those; aggregation combines map-side, so a
listing that takes part in a third of all comparisons costs no task more than the others.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.ranking import global_row_number, with_previous
from estatelake.operators.stats import exact_median
from estatelake.sources.catalog import Catalog, ts_literal

# Rating of a listing that was never compared.
START_RATING = 1500.0

# Fields a logged comparison must carry.
REQUIRED = ["listing_a_id", "listing_b_id", "winner_id", "elo_a_before", "elo_b_before",
            "elo_a_after", "elo_b_after"]
LOG_COLUMNS = ["id", *REQUIRED, "created_at"]

# One row per listing and comparison it took part in; a self comparison counts once.
PARTICIPATION_SQL = """
SELECT id, listing_a_id AS global_id, 'a' AS side, winner_id = listing_a_id AS won,
       winner_id = listing_b_id AND listing_b_id <> listing_a_id AS lost,
       elo_a_before AS before, elo_a_after AS after, created_at
FROM {comparisons}
UNION ALL
SELECT id, listing_b_id, 'b', winner_id = listing_b_id, winner_id = listing_a_id,
       elo_b_before, elo_b_after, created_at
FROM {comparisons} WHERE listing_b_id <> listing_a_id
"""

# Both sides of every comparison, a self comparison included twice: the rating chain checks
# each logged 'before' value, whichever side it sits on.
ALL_SIDES_SQL = PARTICIPATION_SQL.replace("WHERE listing_b_id <> listing_a_id", "")


def rollup_sql(cat: Catalog, comparisons: str | None = None) -> str:
    parts = PARTICIPATION_SQL.replace("{comparisons}", comparisons or cat.view("comparisons"))
    return f"""(
      SELECT global_id, count(*) AS comparisons, count_if(won) AS wins, count_if(lost) AS losses,
             max_by(after, id) AS last_rating
      FROM ({parts}) GROUP BY global_id)"""


def ratings_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per rated listing: comparisons, wins, losses and last logged rating; never compared
    listings get the start rating and zeros."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        SELECT r.global_id, coalesce(p.last_rating, {START_RATING}D) AS elo_rating,
               CAST(coalesce(p.comparisons, 0) AS INT) AS comparison_count,
               CAST(coalesce(p.wins, 0) AS INT) AS wins, CAST(coalesce(p.losses, 0) AS INT) AS losses
        FROM (SELECT DISTINCT global_id FROM {{ratings}}) r
        LEFT JOIN {rollup_sql(cat)} p ON r.global_id = p.global_id""")


def append_comparisons(log: DataFrame, batch: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Append ``batch`` to ``log`` with ids continuing after the log's greatest id, in order of
    created_at (NULL last) then the batch's ``seq`` column.  Rows missing a required field are
    rejected and returned separately; a missing time becomes ``now``.  (new log, rejected)."""
    spark = log.sparkSession
    missing = " OR ".join(f"{c} IS NULL" for c in REQUIRED)
    batch.createOrReplaceTempView("append_batch_in")
    log.createOrReplaceTempView("append_log_in")
    rejected = spark.sql(f"SELECT * FROM append_batch_in WHERE {missing}")
    accepted = spark.sql(f"SELECT * FROM append_batch_in WHERE NOT ({missing})")
    numbered = global_row_number(accepted, ["created_at IS NULL", "created_at", "seq"], "__pos")
    numbered.createOrReplaceTempView("append_numbered")
    cols = ", ".join(REQUIRED)
    new_log = spark.sql(f"""
        SELECT {', '.join(LOG_COLUMNS)} FROM append_log_in
        UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM append_log_in) + __pos AS id, {cols},
               coalesce(created_at, {ts_literal(now)}) AS created_at
        FROM append_numbered""")
    return new_log, rejected


def appended_batch(spark: SparkSession, base: str, now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The log after appending a batch, and the rejected rows of the batch.

    Comparisons above the median id are replayed as a new batch (without ids, in time order) onto
    those at or below it.
    """
    cat = Catalog(spark, base)
    ids = cat.sql("SELECT id FROM {comparisons}")
    median = exact_median(ids, [], "id", "m").first()["m"]
    if now is None:
        now = cat.sql("SELECT max(created_at) AS t FROM {comparisons}").first()["t"]
    log = cat.sql(f"SELECT {', '.join(LOG_COLUMNS)} FROM {{comparisons}} WHERE id <= {median}")
    batch = cat.sql(f"SELECT {', '.join(REQUIRED)}, created_at, id AS seq FROM {{comparisons}} "
                    f"WHERE id > {median}")
    return append_comparisons(log, batch, now)


def comparison_chain_breaks(spark: SparkSession, base: str, tolerance: float = 1e-6) -> DataFrame:
    """Comparisons whose logged 'before' rating does not continue the listing's previous
    'after' rating, plus self comparisons and comparisons won by neither listing."""
    cat = Catalog(spark, base)
    parts = cat.sql(ALL_SIDES_SQL)
    parts.createOrReplaceTempView(cat.name("chain_parts"))
    # One chain step per listing and comparison: its 'after' rating (side a for a self comparison).
    steps = spark.sql(f"""
        SELECT global_id, id, max_by(after, side = 'a') AS after FROM {cat.name('chain_parts')}
        GROUP BY global_id, id""")
    chained = with_previous(steps, ["global_id"], ["id"], ["after"])
    chained.createOrReplaceTempView(cat.name("chain_prev"))
    return cat.sql(f"""
        SELECT p.id, p.side, p.global_id, 'break' AS kind, c.prev_after AS expected, p.before AS logged
        FROM {cat.name('chain_parts')} p JOIN {cat.name('chain_prev')} c
          ON p.global_id = c.global_id AND p.id = c.id
        WHERE c.prev_after IS NOT NULL AND abs(p.before - c.prev_after) > {float(tolerance)}
        UNION ALL
        SELECT id, 'a', listing_a_id, 'self', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
        FROM {{comparisons}} WHERE listing_a_id = listing_b_id
        UNION ALL
        SELECT id, 'a', listing_a_id, 'bad_winner', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
        FROM {{comparisons}} WHERE NOT (winner_id <=> listing_a_id) AND NOT (winner_id <=> listing_b_id)""")


def head_to_head_records(spark: SparkSession, base: str) -> DataFrame:
    """Win-loss record of every unordered pair of listings compared at least once."""
    return Catalog(spark, base).sql("""
        SELECT low_id, high_id, count(*) AS comparisons, count_if(winner_id = low_id) AS low_wins,
               count_if(winner_id = high_id) AS high_wins, min(created_at) AS first_at,
               max(created_at) AS last_at
        FROM (SELECT least(listing_a_id, listing_b_id) AS low_id,
                     greatest(listing_a_id, listing_b_id) AS high_id, winner_id, created_at
              FROM {comparisons} WHERE listing_a_id <> listing_b_id)
        GROUP BY low_id, high_id""")


def most_compared_listings(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The ``top`` listings that took part in the most comparisons, with their win rate."""
    cat = Catalog(spark, base)
    return cat.sql(f"""
        SELECT CAST(row_number() OVER (ORDER BY comparisons DESC, global_id) AS INT) AS rank,
               global_id, comparisons, wins, wins / comparisons AS win_rate
        FROM (SELECT * FROM {rollup_sql(cat)} ORDER BY comparisons DESC, global_id LIMIT {int(top)})""")


def pairwise_strengths(spark: SparkSession, base: str, penalty: float = 0.01,
                       max_iter: int = 1000) -> DataFrame:
    """Preference strength per listing: the maximum-likelihood fit of P(i beats j) =
    1 / (1 + exp(s_j - s_i)) with an L2 penalty ``penalty * sum(s^2)``, by logistic
    regression without intercept on the difference of listing indicators."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer

    cat = Catalog(spark, base)
    valid = cat.sql("""
        SELECT listing_a_id, listing_b_id, CAST(winner_id = listing_a_id AS DOUBLE) AS label
        FROM {comparisons}
        WHERE listing_a_id <> listing_b_id AND (winner_id = listing_a_id OR winner_id = listing_b_id)""")
    ids = valid.selectExpr("listing_a_id AS global_id").union(valid.selectExpr("listing_b_id AS global_id"))
    indexer = StringIndexer(inputCol="global_id", outputCol="idx", stringOrderType="alphabetAsc").fit(ids)
    labels = indexer.labels
    n = len(labels)
    rows = valid.count()
    if rows == 0:
        return spark.createDataFrame([], "global_id string, strength double, rating double")
    indexed = indexer.setInputCol("listing_a_id").setOutputCol("ia").transform(valid)
    indexed = indexer.setInputCol("listing_b_id").setOutputCol("ib").transform(indexed)
    features = _with_difference(indexed, n)
    model = LogisticRegression(maxIter=max_iter, regParam=2.0 * penalty / rows, elasticNetParam=0.0,
                               fitIntercept=False, standardization=False, tol=1e-12,
                               family="binomial").fit(features)
    coef = model.coefficients.toArray().tolist()
    scale = 400.0 / math.log(10.0)
    out = [(labels[i], float(coef[i]), START_RATING + scale * float(coef[i])) for i in range(n)]
    return spark.createDataFrame(out, "global_id string, strength double, rating double")


def _with_difference(indexed: DataFrame, n: int) -> DataFrame:
    """Rows of (label, features) with features = e_a - e_b as a sparse vector of size ``n``."""
    from pyspark.ml.linalg import SparseVector, VectorUDT
    from pyspark.sql.functions import udf

    def diff(ia: float, ib: float) -> SparseVector:
        a, b = int(ia), int(ib)
        return SparseVector(n, [a, b], [1.0, -1.0]) if a < b else SparseVector(n, [b, a], [-1.0, 1.0])

    return indexed.select("label", udf(diff, VectorUDT())("ia", "ib").alias("features"))


# Reference statements of the results above in DuckDB SQL over the raw tables (views named as
# the tables); the tests compare each query with its statement.
SIDES_DUCKDB = """
  SELECT id, 'a' AS side, listing_a_id AS gid, elo_a_before AS before, elo_a_after AS after,
         winner_id = listing_a_id AS won, winner_id = listing_b_id AND listing_a_id <> listing_b_id AS lost,
         listing_a_id = listing_b_id AS self
  FROM comparisons
  UNION ALL
  SELECT id, 'b', listing_b_id, elo_b_before, elo_b_after, winner_id = listing_b_id,
         winner_id = listing_a_id, listing_a_id = listing_b_id
  FROM comparisons"""

RATINGS_ROLLUP_DUCKDB = f"""
WITH sides AS ({SIDES_DUCKDB}),
per_listing AS (
  SELECT gid, count(*) AS n, count(*) FILTER (WHERE won) AS w, count(*) FILTER (WHERE lost) AS l,
         arg_max(after, id) AS last_after
  FROM sides WHERE NOT (self AND side = 'b') GROUP BY gid)
SELECT r.global_id, coalesce(p.last_after, 1500.0) AS elo_rating,
       CAST(coalesce(p.n, 0) AS INTEGER) AS comparison_count,
       CAST(coalesce(p.w, 0) AS INTEGER) AS wins, CAST(coalesce(p.l, 0) AS INTEGER) AS losses
FROM ratings r LEFT JOIN per_listing p ON p.gid = r.global_id
"""

HEAD_TO_HEAD_DUCKDB = """
SELECT least(listing_a_id, listing_b_id) AS low_id, greatest(listing_a_id, listing_b_id) AS high_id,
       count(*) AS comparisons,
       count(*) FILTER (WHERE winner_id = least(listing_a_id, listing_b_id)) AS low_wins,
       count(*) FILTER (WHERE winner_id = greatest(listing_a_id, listing_b_id)) AS high_wins,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM comparisons WHERE listing_a_id <> listing_b_id
GROUP BY 1, 2
"""

MOST_COMPARED_DUCKDB = f"""
WITH sides AS ({SIDES_DUCKDB}),
per_listing AS (
  SELECT gid, count(*) AS n, count(*) FILTER (WHERE won) AS w
  FROM sides WHERE NOT (self AND side = 'b') GROUP BY gid)
SELECT CAST(row_number() OVER (ORDER BY n DESC, gid) AS INTEGER) AS rank, gid AS global_id,
       n AS comparisons, w AS wins, w / n AS win_rate
FROM per_listing ORDER BY n DESC, gid LIMIT 20
"""

CHAIN_BREAKS_DUCKDB = f"""
WITH sides AS ({SIDES_DUCKDB}),
steps AS (SELECT gid, id, arg_min(after, side) AS after FROM sides GROUP BY gid, id),
prev AS (SELECT gid, id, lag(after) OVER (PARTITION BY gid ORDER BY id) AS prev_after FROM steps)
SELECT s.id, s.side, s.gid AS global_id, 'break' AS kind, p.prev_after AS expected, s.before AS logged
FROM sides s JOIN prev p ON s.gid = p.gid AND s.id = p.id
WHERE p.prev_after IS NOT NULL AND abs(s.before - p.prev_after) > 1e-6
UNION ALL
SELECT id, 'a', listing_a_id, 'self', NULL, NULL FROM comparisons WHERE listing_a_id = listing_b_id
UNION ALL
SELECT id, 'a', listing_a_id, 'bad_winner', NULL, NULL FROM comparisons
WHERE winner_id IS NULL OR (winner_id <> listing_a_id AND winner_id <> listing_b_id)
"""
