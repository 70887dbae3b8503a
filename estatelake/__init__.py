"""Spark jobs for a changing property-listing catalogue.

Raw search responses, detail fetches and price histories are upserted into keyed tables,
refined into a listings mart, checked for contracts, quality and freshness, used to learn a
preference rating and to raise one alert per qualifying listing.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session"]
