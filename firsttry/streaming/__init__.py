"""Structured Streaming jobs that read Parquet files.

Each run processes all available files in bounded micro-batches and returns the stored result.
Progress is checkpointed in ``output``, so the next run with the same folder processes only new
files, and an interrupted run resumes without losing or duplicating rows.

No job sets a watermark, because late rows must never be dropped. The ``sql`` folder contains
equivalent DuckDB batch queries, which the tests compare with the streaming results.
"""
