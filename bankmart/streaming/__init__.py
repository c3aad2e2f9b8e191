"""Structured Streaming jobs that incrementally update tables as records arrive.

Late records are never dropped, and each micro-batch is committed exactly once.
"""
