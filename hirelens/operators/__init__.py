"""Reusable DataFrame operators: event reduction, stage reach, joins, running totals."""
