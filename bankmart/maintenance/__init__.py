"""Incremental maintenance of the star schema from staged records, without a full reload."""
