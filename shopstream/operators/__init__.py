"""DataFrame operators: decoding, deduplication, joins and aggregates."""
