"""Data quality tools: profiling, value validation, audits and repairs."""
