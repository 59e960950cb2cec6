"""Keyed, column-owning and append-only table writers over plain Parquet folders."""
