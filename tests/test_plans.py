"""Physical plans: relational jobs stay in the JVM, and scans read only what they need."""

from __future__ import annotations

import pytest

from readmit.plans import features
from readmit.session import setting

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_rows_are_not_shuffled_again_for_a_join_by_encounter(spark, sf_small):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        keyed = features.keyed_features(spark, sf_small)
        joined = keyed.join(spark.range(9).withColumnRenamed("id", "encounter_id"), "encounter_id")
        before, after = (_plan(df).count("Exchange hashpartitioning(encounter_id") for df in (keyed, joined))
    assert after == before + 1  # the other table's
