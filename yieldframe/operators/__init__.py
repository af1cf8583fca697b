"""Relational building blocks and reports over the production tables."""
