"""How home values move over the years, measured on repeated tax valuations of the same homes.

The plain mean of all valuations of a year moves with the mix of homes that it covers.  Here every
home and every year has a level, fitted by least squares to the logarithms of the valuations.  The
levels of the homes cancel out of the equations, so that Spark sums up a small table per city with
one row for each two years, from which the levels of its years are solved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from estatelake.plans.details import latest_fetch_sql
from estatelake.plans.history import VALUATION_STATUS, event_date_sql
from estatelake.sources.catalog import Catalog

YEAR_PAIRS_SQL = """
WITH valued AS (
  SELECT global_id, year(event_date) AS year, ln(max_by(price, struct(event_date, price))) AS level
  FROM (SELECT global_id, price, {event_date} AS event_date FROM {history_table} WHERE status = '{status}' AND price > 0)
  WHERE event_date IS NOT NULL GROUP BY global_id, year(event_date)),
homes AS (
  SELECT global_id, collect_list(struct(year, level)) AS years, avg(level) AS mean
  FROM valued GROUP BY global_id HAVING count(*) > 1),
cities AS (
  SELECT global_id, upper(regexp_replace(city, '^\\\\s+|\\\\s+$', '')) AS city FROM {latest})
SELECT city, a.year, b.year AS other_year, count(*) AS homes, sum(1 / size(years)) AS shared,
       sum(CASE WHEN a.year = b.year THEN a.level - mean ELSE 0 END) AS excess
FROM homes h JOIN cities c ON h.global_id = c.global_id
LATERAL VIEW explode(years) x AS a LATERAL VIEW explode(years) y AS b
WHERE city <> '' GROUP BY city, a.year, b.year
"""


def year_levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """The value index of one city's years from its rows of ``YEAR_PAIRS_SQL``: 100 in the latest
    year, and missing where no chain of homes with shared years leads to it."""
    years = np.unique(pairs["year"])
    row, column = (np.searchsorted(years, pairs[name]) for name in ("year", "other_year"))
    own = row == column
    homes, excess = np.zeros(len(years), np.int64), np.zeros(len(years))
    homes[row[own]], excess[row[own]] = pairs["homes"][own], pairs["excess"][own]
    shared = np.zeros((len(years), len(years)))
    shared[row, column] = pairs["shared"]
    linked = np.arange(len(years)) == len(years) - 1
    while (wider := shared[linked].any(axis=0)).sum() > linked.sum():
        linked = wider
    free = np.flatnonzero(linked)[:-1]                    # the latest year has level 0
    level = np.where(linked, 0.0, np.nan)
    level[free] = np.linalg.solve((np.diag(homes) - shared)[np.ix_(free, free)], excess[free])
    return pd.DataFrame({"city": pairs["city"].iloc[0], "year": years, "homes": homes,
                         "value_index": [None if np.isnan(x) else 100 * np.exp(x) for x in level]})


def valuation_index_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Per city and year: homes valued that year and in others, and the value index."""
    cat = Catalog(spark, base)
    pairs = cat.sql(YEAR_PAIRS_SQL, event_date=event_date_sql(), status=VALUATION_STATUS, latest=latest_fetch_sql(cat))
    return pairs.groupBy("city").applyInPandas(year_levels, "city string, year int, homes long, value_index double")
