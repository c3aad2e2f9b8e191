"""Data sources and sinks: CSV feeds, directories, catalogs and databases."""
