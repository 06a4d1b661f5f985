"""DataFrame-to-DataFrame operators: ranking, reshaping, joins, dedup and statistics."""
