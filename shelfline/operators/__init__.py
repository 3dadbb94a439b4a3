"""DataFrame -> DataFrame operators for cleaning, the warehouse, reports,
features, forecasts and retrieval."""
