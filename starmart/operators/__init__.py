"""Reusable DataFrame operators: star builders, joins, keys, sketches, sequences."""
