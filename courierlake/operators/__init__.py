"""Relational building blocks: validity filters, joins, folds and versioned updates."""
