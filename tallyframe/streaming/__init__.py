"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive.

Each `start_*` function returns running queries, and a matching function reads the stored result.
Late data is accepted indefinitely, so there are no watermarks.
"""
