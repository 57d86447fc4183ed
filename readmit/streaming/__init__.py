"""Structured Streaming jobs that keep current-state tables and reports up to date.

Raw rows land as Parquet files in a landing folder per table; each job reads
its folders as file streams and applies every micro-batch with
``foreachBatch``, merging into published tables (see
:mod:`readmit.sources.tables`). Progress lives in the query's checkpoint; a
query stopped at any point resumes from it. A micro-batch that is replayed
after a failure changes nothing, because every merge is idempotent, or, for
running counters, because the state remembers the last batch it applied.
"""
