"""Structured Streaming jobs: running class counts, CSV ingest and live scoring.

Each job reads a folder of Parquet files as a stream, keeps its progress in
a checkpoint folder, and writes results so that a stopped job restarted on
the same checkpoint neither loses nor repeats rows.
"""
