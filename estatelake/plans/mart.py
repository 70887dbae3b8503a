"""The listings mart: staged details enriched with price history, and the analytics over it.

The mart holds one row per listing: the most recently ingested detail row, its latest asking and
sold events and the price per square metre.  It is published only after its contract passes;
incremental refreshes replace rows by key above the mart's high-water mark.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.operators.mutations import SchemaDrift, schema_differences
from estatelake.operators.stats import count_values, exact_median, materialize, median_of_counts
from estatelake.plans.details import DETAIL_FIELDS, FLAGS, detail_upsert_sql, successful_fetches_sql
from estatelake.plans.history import VALUATION_STATUS, event_date_sql, latest_asking_sql, latest_sold_sql, timeline
from estatelake.sources.catalog import Catalog, derived, ts_literal
from estatelake.sources.tables import SPECS

# Staged listing columns: the detail table without the description, raw record and lifecycle.
STAGED_FIELDS = [c for c in DETAIL_FIELDS if c != "description"] + ["ingested_at"]

MART_COLUMNS = SPECS["listings_mart"].columns

# Columns of the mart that refreshes and streams report.
MART_SUMMARY = ["global_id", "current_price", "latest_asking_price", "sold_price", "is_sold",
                "status", "ingested_at", "price_per_sqm"]

# One row per listing: its detail row with the greatest ingested_at (ties: status ascending,
# NULL last), enriched with the latest asking and sold events and the price per m² rounded
# half away from zero.
MART_SQL = """
WITH listing AS (
  SELECT w.* FROM (
    SELECT min_by(named_struct({staged}),
                  struct(-unix_micros(ingested_at), status IS NULL, status)) AS w
    FROM {details} WHERE global_id IS NOT NULL GROUP BY global_id))
SELECT {mart_columns}
FROM (
  SELECT l.*, l.price AS current_price, a.latest_asking_price, a.latest_asking_date,
         s.sold_price, s.sold_date, s.sold_price IS NOT NULL AS is_sold,
         CASE WHEN l.living_area > 0
              THEN CAST(round(CAST(l.price AS DECIMAL(20, 0)) / CAST(l.living_area AS DECIMAL(20, 0)), 0) AS BIGINT)
         END AS price_per_sqm
  FROM listing l
  LEFT JOIN {asking} a ON l.global_id = a.global_id
  LEFT JOIN {sold} s ON l.global_id = s.global_id)
"""


def mart_sql(cat: Catalog, details: str, history: str | None = None) -> str:
    """SQL of the mart from a FROM-source of detail rows and (by default) the history view."""
    return MART_SQL.format(
        staged=", ".join(f"'{c}', {c}" for c in STAGED_FIELDS),
        details=details, asking=latest_asking_sql(cat, history), sold=latest_sold_sql(cat, history),
        mart_columns=", ".join(MART_COLUMNS))


@derived("listings_mart")
def _mart(cat: Catalog) -> str:
    # Stale flags do not reach the mart, so the detail rows need no search table.
    return mart_sql(cat, cat.view("detail_upsert"))


def check_mart_contract(mart: DataFrame) -> None:
    """Fail when the mart's columns or types drift from the declared mart schema."""
    drift = schema_differences(SPECS["listings_mart"].schema, mart.schema)
    if drift:
        raise SchemaDrift(f"listings mart differs from its contract: {drift}")


# ---------------------------------------------------------------- queries

def build_listings_mart(spark: SparkSession, base: str) -> DataFrame:
    """One row per listing: its latest detail, latest asking and sold prices, price per m²."""
    mart = Catalog(spark, base).table("listings_mart")
    check_mart_contract(mart)
    return mart


def median_fetch_time(cat: Catalog) -> dt.datetime | None:
    """Exact median of the fetch times (mean of the two middle ones when even)."""
    micros = cat.sql("SELECT unix_micros(fetched_at) AS t FROM {listing_records}")
    row = exact_median(micros, [], "t", "m").first()
    if row is None or row["m"] is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(row["m"]))


def mart_before(spark: SparkSession, base: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """The mart of the detail fetches before ``cutoff`` (default: the median fetch time)."""
    cat = Catalog(spark, base)
    cutoff = cutoff or median_fetch_time(cat)
    early = f"(SELECT * FROM {cat.view('detail_fetches')} WHERE " + (
        f"fetched_at < {ts_literal(cutoff)})" if cutoff else "FALSE)")
    return cat.sql(mart_sql(cat, "(" + detail_upsert_sql(early) + ")"))


def refresh_rating_sample(spark: SparkSession, base: str, size: int = 100) -> DataFrame:
    """The rating sample after a refresh: a previous sample of the first 50 early-published
    listings in hash order, topped up to ``size`` from the mart, never evicting a member."""
    return Catalog(spark, base).sql(f"""
        WITH previous AS (
          SELECT global_id FROM {{listings_mart}} WHERE publication_date < '2025-03-01'
          ORDER BY md5(global_id), global_id LIMIT 50),
        room AS (SELECT greatest(0, {int(size)} - count(*)) AS n FROM previous),
        candidates AS (
          SELECT global_id, row_number() OVER (ORDER BY md5(global_id), global_id) AS r
          FROM (SELECT m.global_id
                FROM (SELECT DISTINCT global_id FROM {{listings_mart}} WHERE global_id IS NOT NULL) m
                LEFT ANTI JOIN previous p ON m.global_id = p.global_id
                ORDER BY md5(m.global_id), m.global_id LIMIT {int(size)}))
        SELECT global_id FROM previous
        UNION ALL
        SELECT global_id FROM candidates WHERE r <= (SELECT n FROM room)""")


def price_per_sqm_by_city_month(spark: SparkSession, base: str) -> DataFrame:
    """Exact median and mean price per m² of bought listings by city and publication month."""
    cat = Catalog(spark, base)
    rows = cat.sql("""
        SELECT upper(regexp_replace(city, '^\\\\s+|\\\\s+$', '')) AS city,
               substring(publication_date, 1, 7) AS month, price_per_sqm
        FROM {listings_mart}
        WHERE price_per_sqm IS NOT NULL AND offering_type = 'buy' AND publication_date IS NOT NULL""")
    return grouped_stats(rows, ["city", "month"], "price_per_sqm", "listings", "median_ppsqm", "mean_ppsqm")


def price_per_sqm_by_postcode_area(spark: SparkSession, base: str) -> DataFrame:
    """Exact median and mean price per m² of bought listings by four-digit postcode area and quarter of
    publication, which shows local markets that a city's figures hide.  Rows without a valid postcode
    or month are left out."""
    rows = Catalog(spark, base).sql("""
        SELECT left(regexp_replace(postcode, '(?U)\\\\s', ''), 4) AS postcode_area,
               concat(left(publication_date, 4), '-Q',
                      CAST(ceil(CAST(substring(publication_date, 6, 2) AS INT) / 3) AS STRING)) AS quarter, price_per_sqm
        FROM {listings_mart}
        WHERE price_per_sqm IS NOT NULL AND offering_type = 'buy'
          AND left(publication_date, 7) RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])$'""").where("postcode_area RLIKE '^[0-9]{4}$'")
    return grouped_stats(rows, ["postcode_area", "quarter"], "price_per_sqm", "listings", "median_ppsqm", "mean_ppsqm")


def grouped_stats(rows: DataFrame, keys: list[str], value: str, count_name: str,
                  median_name: str, mean_name: str) -> DataFrame:
    """Per group: number of non-NULL values, their exact median and mean.

    All three come from one written table of counted values, so ``rows`` is evaluated once.
    """
    spark = rows.sparkSession
    counted = count_values(rows, keys, value)
    med = median_of_counts(counted, keys, median_name)
    view = f"stats_in_{uuid.uuid4().hex[:12]}"
    counted.createOrReplaceTempView(view)
    med.createOrReplaceTempView(view + "_m")
    k = ", ".join(f"s.`{c}`" for c in keys)
    on = " AND ".join(f"s.`{c}` <=> m.`{c}`" for c in keys)
    group = ", ".join(f"`{c}`" for c in keys)
    return spark.sql(f"""
        SELECT {k}, s.n AS `{count_name}`, m.`{median_name}`, s.mean AS `{mean_name}`
        FROM (SELECT {group}, sum(__w) AS n, sum(CAST(__v AS DOUBLE) * __w) / sum(__w) AS mean
              FROM {view} GROUP BY {group}) s
        LEFT JOIN {view}_m m ON {on}""")


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per city: listing count and approximate 25th, 50th, 75th and 90th price percentiles
    (a mergeable sketch combined map-side; rank error about 1 / ``accuracy``)."""
    return Catalog(spark, base).sql(f"""
        SELECT city, listings, CAST(q[0] AS BIGINT) AS p25, CAST(q[1] AS BIGINT) AS p50,
               CAST(q[2] AS BIGINT) AS p75, CAST(q[3] AS BIGINT) AS p90
        FROM (SELECT city, count(*) AS listings,
                     percentile_approx(current_price, array(0.25, 0.5, 0.75, 0.9), {int(accuracy)}) AS q
              FROM {{listings_mart}} WHERE current_price IS NOT NULL GROUP BY city)""")


def amenity_share_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Per city and amenity: listings with a known flag, those with the amenity, the share."""
    pairs = ", ".join(f"named_struct('amenity', '{f}', 'flag', {f})" for f in FLAGS)
    return Catalog(spark, base).sql(f"""
        SELECT city, amenity, count(flag) AS known, count_if(flag) AS with_it,
               CASE WHEN count(flag) > 0 THEN count_if(flag) / count(flag) END AS share
        FROM (SELECT city, inline(array({pairs})) FROM {{listings_mart}})
        GROUP BY city, amenity""")


def outcomes_sql(cat: Catalog) -> str:
    """Per published listing with a dated sold or withdrawn event: its first such event (sold
    before withdrawn on one day), days since publication and sold over asking price."""
    timeline(cat)
    return f"""(
      SELECT m.global_id, e.w.status AS outcome, e.w.event_date AS end_date,
             CAST(datediff(e.w.event_date, m.published) AS INT) AS days,
             CASE WHEN e.w.status = 'sold' AND m.sold_price > 0 AND m.latest_asking_price > 0
                  THEN CAST(m.sold_price AS DOUBLE) / m.latest_asking_price END AS sold_to_asking
      FROM (SELECT global_id, try_to_date(publication_date, 'yyyy-MM-dd') AS published,
                   sold_price, latest_asking_price FROM {cat.view('listings_mart')}) m
      JOIN (SELECT global_id, min(named_struct('event_date', event_date, 'status', status)) AS w
            FROM {cat.name('timeline')}
            WHERE status IN ('sold', 'withdrawn') AND event_date IS NOT NULL
            GROUP BY global_id) e
        ON m.global_id = e.global_id
      WHERE m.published IS NOT NULL)"""


def days_on_market(spark: SparkSession, base: str) -> DataFrame:
    """Days from publication to the first sold or withdrawn event, and sold over asking."""
    cat = Catalog(spark, base)
    return cat.sql(f"SELECT * FROM {outcomes_sql(cat)}")


def unsold_share_by_days(spark: SparkSession, base: str) -> DataFrame:
    """Per city and day after publication on which homes were sold: homes observed that long, sales, and
    the share still unsold.

    Homes that are still for sale count as long as they were seen, so the share is not biased towards
    quick sales (the product-limit estimate).
    """
    cat = Catalog(spark, base)
    days = cat.sql(f"""
        WITH observed AS (
          SELECT upper(regexp_replace(m.city, '^\\\\s+|\\\\s+$', '')) AS city, o.outcome <=> 'sold' AS sale,
                 coalesce(o.days, datediff(to_date(m.ingested_at), m.published)) AS day
          FROM (SELECT *, try_to_date(publication_date, 'yyyy-MM-dd') AS published FROM {{listings_mart}}) m
          LEFT JOIN {outcomes_sql(cat)} o ON m.global_id = o.global_id
          WHERE m.offering_type = 'buy' AND m.published IS NOT NULL)
        SELECT city, day, sum(count(*)) OVER (PARTITION BY city ORDER BY day DESC) AS at_risk, count_if(sale) AS sold
        FROM observed WHERE day >= 0 GROUP BY city, day""")
    unsold = F.product(1 - F.col("sold") / F.col("at_risk")).over(Window.partitionBy("city").orderBy("day"))
    return days.where("sold > 0").withColumn("unsold_share", unsold)


def valuation_vs_asking(spark: SparkSession, base: str) -> DataFrame:
    """Per city: listings with a current price and a tax valuation, and the exact median and
    mean ratio of price to the latest valuation."""
    cat = Catalog(spark, base)
    rows = cat.sql(f"""
        WITH woz AS (
          SELECT global_id, price, {event_date_sql()} AS event_date
          FROM {{history_table}} WHERE status = '{VALUATION_STATUS}'),
        valuation AS (
          SELECT global_id, max_by(price, struct(event_date, price)) AS valuation
          FROM woz WHERE event_date IS NOT NULL GROUP BY global_id)
        SELECT m.city, CAST(m.current_price AS DOUBLE) / v.valuation AS ratio
        FROM {{listings_mart}} m JOIN valuation v ON m.global_id = v.global_id
        WHERE m.current_price > 0 AND v.valuation > 0""")
    return grouped_stats(rows, ["city"], "ratio", "listings", "median_ratio", "mean_ratio")


def broker_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Per broker: listings carried, sold, median asking price and median days on market."""
    cat = Catalog(spark, base)
    carried = cat.sql(f"""
        WITH latest AS (
          SELECT global_id, max_by(broker_id, struct(fetched_at, fetch_id)) AS broker_id
          FROM {successful_fetches_sql(cat)} GROUP BY global_id)
        SELECT l.broker_id, m.global_id, m.current_price, m.is_sold, o.days
        FROM {{listings_mart}} m JOIN latest l ON m.global_id = l.global_id
        LEFT JOIN {outcomes_sql(cat)} o ON m.global_id = o.global_id
        WHERE l.broker_id <> ''""")
    carried = materialize(carried, "broker-carried")
    carried.createOrReplaceTempView(cat.name("broker_carried"))
    exact_median(carried, ["broker_id"], "current_price", "median_price").createOrReplaceTempView(
        cat.name("broker_price"))
    exact_median(carried.where("is_sold"), ["broker_id"], "days", "median_days").createOrReplaceTempView(
        cat.name("broker_days"))
    return cat.sql(f"""
        WITH names AS (
          SELECT broker_id, max_by(broker_name, struct(fetched_at, fetch_id)) AS broker_name
          FROM {successful_fetches_sql(cat)} WHERE broker_id <> '' GROUP BY broker_id),
        counts AS (
          SELECT broker_id, count(DISTINCT global_id) AS listings,
                 count(DISTINCT CASE WHEN is_sold THEN global_id END) AS sold
          FROM {cat.name('broker_carried')} GROUP BY broker_id)
        SELECT c.broker_id, n.broker_name, c.listings, c.sold, p.median_price, d.median_days
        FROM counts c LEFT JOIN names n ON c.broker_id = n.broker_id
        LEFT JOIN {cat.name('broker_price')} p ON c.broker_id = p.broker_id
        LEFT JOIN {cat.name('broker_days')} d ON c.broker_id = d.broker_id""")
