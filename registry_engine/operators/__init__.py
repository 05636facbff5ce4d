"""Reusable DataFrame operators: filters, joins, lookups, data-quality checks,
graph components and approximate summaries."""
