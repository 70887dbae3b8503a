"""What homes for sale are worth, judged by the nearest comparable sales.

Nearest sales are found exactly without pairing every home with every sale: both are put into
cells of latitude and longitude, and a home meets the sales of its own cell and the eight around
it.  When these hold enough sales that are nearer than anything outside can be, the home is done;
the others go on with cells four times as wide.  Homes in dense places thus never meet the sales
of a whole region, and the type of home and the band of its area are part of the join key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from estatelake.operators.stats import materialize
from estatelake.plans.matching import EARTH_RADIUS_KM
from estatelake.sources.catalog import Catalog

NEAREST = 5
FIRST_CELL = 0.002            # degrees
WIDENINGS = 6                 # after these, a home meets all sales of its type and area

# Areas within a fifth of a home's own lie in at most two bands of this width.
AREA_BAND = "CAST(floor(ln({area}) / ln(1.5)) AS INT)"

HOMES_SQL = """
SELECT global_id, object_type, living_area, latitude, longitude, current_price
FROM {listings_mart}
WHERE offering_type = 'buy' AND living_area > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND status = 'available' AND NOT is_sold
"""

SALES_SQL = f"""
SELECT global_id AS sale_id, object_type, living_area AS sale_area, latitude AS sale_latitude,
       longitude AS sale_longitude, sold_price / living_area AS per_sqm, {AREA_BAND.format(area="living_area")} AS band
FROM {{listings_mart}}
WHERE offering_type = 'buy' AND living_area > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND is_sold AND sold_price > 0 AND object_type IS NOT NULL
"""

# The nearest sales of each home among those in reach, and whether no other sale can be nearer:
# outside the nine cells, every place is at least as far as the meridian one cell away.
ROUND_SQL = """
WITH places AS (
  SELECT global_id, object_type, living_area, latitude, longitude, band, x, y FROM {homes}
  LATERAL VIEW explode(sequence({least_band}, {greatest_band})) b AS band
  LATERAL VIEW explode({rows}) r AS y
  LATERAL VIEW explode({columns}) c AS x),
pairs AS (
  SELECT p.global_id, s.sale_id, s.per_sqm,
         2 * {earth} * asin(sqrt(least(1,
           pow(sin(radians(s.sale_latitude - p.latitude) / 2), 2) +
           cos(radians(p.latitude)) * cos(radians(s.sale_latitude)) *
           pow(sin(radians(s.sale_longitude - p.longitude) / 2), 2)))) AS km
  FROM places p JOIN (SELECT *, {sale_row} AS y, {sale_column} AS x FROM {sales}) s
    ON p.object_type = s.object_type AND p.band = s.band AND p.x = s.x AND p.y = s.y
  WHERE abs(s.sale_area - p.living_area) * 5L <= p.living_area),
nearest AS (
  SELECT global_id, count(*) AS comparables, max(km) AS farthest_km, sort_array(collect_list(per_sqm)) AS per_sqm
  FROM (SELECT *, row_number() OVER (PARTITION BY global_id ORDER BY km, sale_id) AS place FROM pairs)
  WHERE place <= {nearest} GROUP BY global_id)
SELECT h.*, coalesce(n.comparables, 0) AS comparables, n.farthest_km, n.per_sqm,
       {last} OR coalesce(n.comparables = {nearest} AND n.farthest_km < {reach}, FALSE) AS settled
FROM {homes} h LEFT JOIN nearest n ON h.global_id = n.global_id
"""


def nearest_sales(homes: DataFrame, sales: DataFrame) -> DataFrame:
    """Each home with ``comparables`` (how many of the nearest sales it has), ``farthest_km`` and
    their sorted prices ``per_sqm``; columns as in ``HOMES_SQL`` and ``SALES_SQL``."""
    spark, settled = homes.sparkSession, []
    columns = homes.columns
    materialize(sales, "comparable-sales").createOrReplaceTempView("comparable_sales")
    homes = materialize(homes, "homes-for-sale")
    for widening in range(WIDENINGS + 1):
        last, cell = widening == WIDENINGS, FIRST_CELL * 4 ** widening
        homes.createOrReplaceTempView("homes_to_compare")
        row, column = (f"CAST(floor({{0}}{name} / {cell}D) AS BIGINT)" for name in ("latitude", "longitude"))
        around = "array(0L)" if last else "sequence({0} - 1, {0} + 1)"
        found = materialize(spark.sql(ROUND_SQL.format(
            homes="homes_to_compare", sales="comparable_sales", earth=EARTH_RADIUS_KM, nearest=NEAREST, last=last,
            least_band=AREA_BAND.format(area="living_area * 4D / 5"), greatest_band=AREA_BAND.format(area="living_area * 6D / 5"),
            rows=around.format(row.format("")), columns=around.format(column.format("")),
            sale_row="0L" if last else row.format("sale_"), sale_column="0L" if last else column.format("sale_"),
            reach=f"{EARTH_RADIUS_KM} * asin(cos(radians(h.latitude)) * sin(radians(least({min(cell, 90)}D, 180 - abs(h.longitude)))))",
        )), "nearest-sales")
        settled.append(found.where("settled"))
        homes = found.where("NOT settled").select(*columns)
        if homes.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled).drop("settled")


def comparable_sales_estimate(spark: SparkSession, base: str) -> DataFrame:
    """An estimate for each home for sale: its living area times the median price per m² of the five
    nearest sales of the same type and about the same area, and the asking price against it."""
    cat = Catalog(spark, base)
    return nearest_sales(cat.sql(HOMES_SQL), cat.sql(SALES_SQL)).selectExpr(
        "global_id", "CAST(comparables AS INT) AS comparables", "farthest_km", "current_price",
        "living_area * (get(per_sqm, CAST((comparables - 1) DIV 2 AS INT)) + get(per_sqm, CAST(comparables DIV 2 AS INT))) / 2 AS estimate",
    ).selectExpr("global_id", "comparables", "farthest_km", "estimate", "try_divide(current_price, estimate) AS asking_ratio")
