"""Reusable DataFrame operators: projections, joins, aggregations, keys and changes."""
