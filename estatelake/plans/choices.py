"""Which features of a home people prefer, learnt from their choices between two homes.

The strength of a home is a weighted sum of its features, and the difference of two strengths gives
the odds of one being chosen over the other.  Homes that were never compared thus get a rating too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.stats import materialize
from estatelake.plans.mart import build_listings_mart
from estatelake.plans.model import FEATURES, feature_matrix
from estatelake.sources.catalog import Catalog
from estatelake.sources.store import Store

PENALTY = 0.01                # times the sum of squared weights, added to the summed loss

# Winner and loser of every choice between two different homes.
CHOICES_SQL = """
SELECT id, winner_id, CASE WHEN winner_id = listing_a_id THEN listing_b_id ELSE listing_a_id END AS loser_id
FROM {comparisons} WHERE winner_id IN (listing_a_id, listing_b_id) AND listing_a_id <> listing_b_id
"""


def standardised(matrix: DataFrame) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """``global_id, x`` with every feature at mean 0 and population deviation 1 (a constant one at
    0), and the mean and deviation of each."""
    seen = matrix.agg(*(f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in
                        [("mean", F.avg), ("spread", F.stddev_pop), ("least", F.min), ("greatest", F.max)])).first()
    scale = {c: (seen[f"mean_{c}"] or 0.0, seen[f"spread_{c}"] if seen[f"least_{c}"] != seen[f"greatest_{c}"] else 0.0)
             for c in FEATURES}
    values = [(F.col(c) - mean) / spread if spread else F.lit(0.0) for c, (mean, spread) in scale.items()]
    return matrix.select("global_id", F.array(*values).alias("x")), scale


def preference_weights(differences: DataFrame) -> list[float]:
    """The weights that make the choices likeliest, from ``id, d``: features of the winner less those
    of the loser."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    n = differences.count()
    if not n:
        return [0.0] * len(FEATURES)
    # a choice says the same with both sides swapped, and the fit wants examples of both outcomes
    sides = differences.withColumn("label", (F.col("id") % 2 == 0).cast("double")).select(
        "label", array_to_vector(F.transform("d", lambda v: v * (2 * F.col("label") - 1))).alias("features"))
    fit = LogisticRegression(fitIntercept=False, standardization=False, regParam=2 * PENALTY / n, tol=1e-12, maxIter=1000)
    return fit.fit(sides).coefficients.tolist()


def rate_listings_from_choices(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Every listing of the mart with its number of ``comparisons`` and the ``rating`` that its features
    give, on the scale where 400 points are odds of ten to one.

    The ratings and the weight, mean and deviation of every feature are written to the tables
    ``listing_ratings`` and ``preference_weights`` of ``store`` (by default a new one)."""
    store = store or Store(spark, f"estate_{uuid.uuid4().hex[:12]}")
    mart = materialize(build_listings_mart(spark, base).select("global_id", *FEATURES), "rated-listings")
    features, scale = standardised(materialize(feature_matrix(mart, label=False), "rated-features"))
    sides = {side: features.select(F.col("global_id").alias(f"{side}_id"), F.col("x").alias(side)) for side in ("winner", "loser")}
    choices = materialize(Catalog(spark, base).sql(CHOICES_SQL).join(sides["winner"], "winner_id").join(sides["loser"], "loser_id")
                          .select("id", "winner_id", "loser_id", F.zip_with("winner", "loser", lambda a, b: a - b).alias("d")),
                          "choices")
    weights = preference_weights(choices)
    store.replace("preference_weights", spark.createDataFrame(
        [(c, weight, *scale[c]) for c, weight in zip(FEATURES, weights)], "feature string, weight double, mean double, spread double"))

    counts = (choices.select(F.explode(F.array("winner_id", "loser_id")).alias("global_id"))
              .groupBy("global_id").agg(F.count("*").alias("comparisons")))
    strength = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights)), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return store.replace("listing_ratings", features.join(counts, "global_id", "left").select(
        "global_id", F.coalesce("comparisons", F.lit(0)).alias("comparisons"),
        (1500 + 400 * strength / F.log(F.lit(10.0))).alias("rating")))
