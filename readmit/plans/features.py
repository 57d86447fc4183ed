"""The readmission feature table derived from the clean table.

One projection: the label becomes ``target``, the seven counts pass through,
eleven columns are derived, five categories pass through and the three codes
are cut to their three-character group. The plain table has no identifier;
the keyed one keeps ``encounter_id`` and ``patient_nbr`` for splitting,
scoring and joining results back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit import schemas
from readmit.functions import derive, text
from readmit.plans import clean as clean_plan
from readmit.session import warehouse_dir
from readmit.sources.files import CSV_WRITE_OPTIONS
from readmit.sources.tables import publish_table, read_published, read_raw

UTILIZATION = ("number_outpatient", "number_emergency", "number_inpatient")


def feature_columns() -> list:
    """The 24 feature expressions over the clean table, in output order."""
    return [
        F.col("readmitted_label").alias("target"),
        *schemas.COUNT_COLUMNS,
        derive.row_total(*UTILIZATION).alias("utilization_total"),
        derive.safe_ratio("num_medications", "time_in_hospital").alias("meds_per_day"),
        derive.safe_ratio("num_procedures", "time_in_hospital").alias("procedures_per_day"),
        derive.flag(F.col("diabetesMed") == F.lit("Yes")).alias("diabetesmed_flag"),
        derive.flag(F.col("insulin").isin(*derive.INSULIN_USED)).alias("insulin_used_flag"),
        derive.flag(F.col("change_flag") == F.lit("Ch")).alias("med_changed_flag"),
        derive.flag(F.col("number_inpatient") >= F.lit(2)).alias("high_inpatient_flag"),
        derive.age_midpoint("age").alias("age_mid"),
        "gender", "race", "insulin", "change_flag", "diabetesMed",
        *(text.code_prefix(f"diag_{i}").alias(f"diag{i}_grp") for i in (1, 2, 3)),
    ]


def build_features(clean: DataFrame, keep_ids: bool = False) -> DataFrame:
    """The feature table; ``keep_ids`` puts ``encounter_id, patient_nbr`` first."""
    ids = schemas.ID_COLUMNS if keep_ids else []
    return clean.select(*ids, *feature_columns())


def keyed_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keyed feature table over the raw tables in ``raw_dir`` (lazy)."""
    return build_features(clean_plan.build_clean(read_raw(spark, raw_dir)), keep_ids=True)


def features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feature table without identifiers over the raw tables in ``raw_dir`` (lazy)."""
    return build_features(clean_plan.build_clean(read_raw(spark, raw_dir)))


def build_feature_table(spark: SparkSession, raw_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Rebuild stage, clean and feature tables, export the features as CSV.

    The feature table is replaced whole under ``warehouse``/diabetes_features
    and exported with a header to ``warehouse``/exports/diabetes_features.
    Returns the feature table as published.
    """
    warehouse = warehouse or warehouse_dir(spark)
    clean = clean_plan.build_clean_dataset(spark, raw_dir, warehouse)
    publish_table(build_features(clean), f"{warehouse}/diabetes_features")
    table = read_published(spark, f"{warehouse}/diabetes_features")
    publish_table(table, f"{warehouse}/exports/diabetes_features", fmt="csv",
                  options=CSV_WRITE_OPTIONS)
    return table


def build_feature_table_keyed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feature table that keeps ``encounter_id`` and ``patient_nbr``."""
    return keyed_features(spark, raw_dir)


def _per_encounter(spark: SparkSession, raw_dir: str, *cols: str) -> DataFrame:
    return keyed_features(spark, raw_dir).select("encounter_id", *cols)


def utilization_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Prior outpatient + emergency + inpatient visits of each encounter."""
    return _per_encounter(spark, raw_dir, "utilization_total")


def per_day_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Medications and procedures per hospital day (0.0 for stays of 0 days or less)."""
    return _per_encounter(spark, raw_dir, "meds_per_day", "procedures_per_day")


def equality_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flags for prescribed diabetes medication and changed medication."""
    return _per_encounter(spark, raw_dir, "diabetesmed_flag", "med_changed_flag")


def membership_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flag for insulin used, whatever the dose trend."""
    return _per_encounter(spark, raw_dir, "insulin_used_flag")


def threshold_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flag for two or more inpatient stays in the prior year."""
    return _per_encounter(spark, raw_dir, "high_inpatient_flag")


def age_midpoint(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Numeric midpoint of the age band, NULL for unrecognised labels."""
    return _per_encounter(spark, raw_dir, "age_mid")


def diagnosis_prefix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Three-character groups of the three diagnosis codes."""
    return _per_encounter(spark, raw_dir, "diag1_grp", "diag2_grp", "diag3_grp")


# -- the same results as DuckDB SQL, used by the tests ---------------------------

_AGE_CASE = " ".join(f"WHEN '{k}' THEN {v}" for k, v in derive.AGE_MIDPOINTS.items())
_INSULIN = ", ".join(f"'{v}'" for v in derive.INSULIN_USED)

_FEATURE_SELECT = f"""
  readmitted_label AS target, time_in_hospital, num_medications, num_lab_procedures,
  num_procedures, number_outpatient, number_emergency, number_inpatient,
  (number_outpatient + number_emergency + number_inpatient)::BIGINT AS utilization_total,
  CASE WHEN time_in_hospital > 0 THEN CAST(num_medications AS DOUBLE) / time_in_hospital
       ELSE 0.0 END AS meds_per_day,
  CASE WHEN time_in_hospital > 0 THEN CAST(num_procedures AS DOUBLE) / time_in_hospital
       ELSE 0.0 END AS procedures_per_day,
  (CASE WHEN "diabetesMed" = 'Yes' THEN 1 ELSE 0 END)::BIGINT AS diabetesmed_flag,
  (CASE WHEN insulin IN ({_INSULIN}) THEN 1 ELSE 0 END)::BIGINT AS insulin_used_flag,
  (CASE WHEN change_flag = 'Ch' THEN 1 ELSE 0 END)::BIGINT AS med_changed_flag,
  (CASE WHEN number_inpatient >= 2 THEN 1 ELSE 0 END)::BIGINT AS high_inpatient_flag,
  (CASE age {_AGE_CASE} ELSE NULL END)::BIGINT AS age_mid,
  gender, race, insulin, change_flag, "diabetesMed",
  substring(diag_1, 1, 3) AS diag1_grp, substring(diag_2, 1, 3) AS diag2_grp,
  substring(diag_3, 1, 3) AS diag3_grp"""

FEATURE_CTES = f"""{clean_plan.STAGE_CTES},
diabetes_features AS (SELECT {_FEATURE_SELECT} FROM diabetes_clean),
features_keyed AS (SELECT encounter_id, patient_nbr, {_FEATURE_SELECT} FROM diabetes_clean)
"""

BUILD_FEATURE_TABLE_SQL = f"WITH {FEATURE_CTES} SELECT * FROM diabetes_features"
BUILD_FEATURE_TABLE_KEYED_SQL = f"WITH {FEATURE_CTES} SELECT * FROM features_keyed"
UTILIZATION_TOTAL_SQL = f"WITH {FEATURE_CTES} SELECT encounter_id, utilization_total FROM features_keyed"
PER_DAY_RATES_SQL = (f"WITH {FEATURE_CTES} SELECT encounter_id, meds_per_day, procedures_per_day "
                     "FROM features_keyed")
EQUALITY_FLAGS_SQL = (f"WITH {FEATURE_CTES} SELECT encounter_id, diabetesmed_flag, med_changed_flag "
                      "FROM features_keyed")
MEMBERSHIP_FLAG_SQL = f"WITH {FEATURE_CTES} SELECT encounter_id, insulin_used_flag FROM features_keyed"
THRESHOLD_FLAG_SQL = f"WITH {FEATURE_CTES} SELECT encounter_id, high_inpatient_flag FROM features_keyed"
AGE_MIDPOINT_SQL = f"WITH {FEATURE_CTES} SELECT encounter_id, age_mid FROM features_keyed"
DIAGNOSIS_PREFIX_SQL = (f"WITH {FEATURE_CTES} SELECT encounter_id, diag1_grp, diag2_grp, diag3_grp "
                        "FROM features_keyed")
