"""Relational operators: cleaning, joins, aggregates, data-quality checks."""
