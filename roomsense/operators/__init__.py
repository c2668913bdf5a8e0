"""DataFrame -> DataFrame operators: aggregates, series windows, joins, splits, metrics."""
