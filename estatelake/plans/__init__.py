"""The jobs of the catalogue, one module per area: search, details, history, mart, worklists,
quality, ratings, model and alerts."""
