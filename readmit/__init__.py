"""Readmission feature building, data-quality checks and model training on Spark.

The package turns four raw hospital tables (patients, encounters, treatments,
diagnoses) into a validated encounter-level feature table, checks it, and
trains and evaluates a readmission classifier, all as Spark jobs.

Layout:

- ``readmit.sources``: declared-schema reads, CSV and report writers, table
  publishing that readers never see half-written.
- ``readmit.functions``: column expressions (cleaning, derived features).
- ``readmit.operators``: DataFrame-to-DataFrame building blocks (dedup,
  pivot, skew-aware joins, checks, metrics, encoders, the network).
- ``readmit.plans``: the jobs, each taking a Spark session and the folder
  that holds the raw tables.
- ``readmit.streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
