"""Approximate estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from readmit.plans import analytics


def test_distinct_patients_within_five_percent(spark, sf_small, data_root):
    for folder in (sf_small, f"{data_root}/sf0.01"):
        enc = analytics._raw_encounters(spark, folder)
        est = {r["month"]: r["patients_est"] for r in analytics.distinct_per_month(enc).collect()}
        exact = (enc.filter("patient_nbr IS NOT NULL AND admitted_at IS NOT NULL")
                 .groupBy(analytics.utc_month("admitted_at").alias("month"))
                 .agg(F.count_distinct("patient_nbr").alias("n")).collect())
        assert len(est) == len(exact)
        for r in exact:
            assert abs(est[r["month"]] - r["n"]) <= 0.05 * r["n"]
