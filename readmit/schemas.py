"""Declared schemas and column lists of the raw, stage and feature tables.

Hospital column names are defined here once; operators take them as
arguments and jobs read them from here.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw tables as they land, with the load time every row carries.
PATIENTS_RAW = _struct(
    ("patient_nbr", L), ("age", S), ("gender", S), ("race", S), ("loaded_at", TS)
)
ENCOUNTERS_RAW = _struct(
    ("encounter_id", L), ("patient_nbr", L), ("time_in_hospital", L),
    ("number_outpatient", L), ("number_emergency", L), ("number_inpatient", L),
    ("readmitted_label", L), ("admitted_at", TS), ("loaded_at", TS),
)
TREATMENTS_RAW = _struct(
    ("encounter_id", L), ("num_medications", L), ("num_lab_procedures", L),
    ("num_procedures", L), ("insulin", S), ("change", S), ("diabetesMed", S),
    ("loaded_at", TS),
)
DIAGNOSES_RAW = _struct(
    ("encounter_id", L), ("diag_seq", L), ("diag_code", S), ("loaded_at", TS)
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS_RAW,
    "encounters": ENCOUNTERS_RAW,
    "treatments": TREATMENTS_RAW,
    "diagnoses": DIAGNOSES_RAW,
}

# The columns the build reads from each raw table (everything but load metadata).
JOB_COLUMNS: dict[str, list[str]] = {
    "patients": ["patient_nbr", "age", "gender", "race"],
    "encounters": [
        "encounter_id", "patient_nbr", "time_in_hospital", "number_outpatient",
        "number_emergency", "number_inpatient", "readmitted_label",
    ],
    "treatments": [
        "encounter_id", "num_medications", "num_lab_procedures", "num_procedures",
        "insulin", "change", "diabetesMed",
    ],
    "diagnoses": ["encounter_id", "diag_seq", "diag_code"],
}

# Deduplication keys of each raw table.
KEYS: dict[str, list[str]] = {
    "patients": ["patient_nbr"],
    "encounters": ["encounter_id"],
    "treatments": ["encounter_id"],
    "diagnoses": ["encounter_id", "diag_seq"],
}

LOAD_TIME = "loaded_at"

CLEAN_COLUMNS = [
    "encounter_id", "patient_nbr", "age", "gender", "race", "time_in_hospital",
    "num_medications", "num_lab_procedures", "num_procedures", "number_outpatient",
    "number_emergency", "number_inpatient", "readmitted_label", "insulin",
    "change_flag", "diabetesMed", "diag_1", "diag_2", "diag_3",
]

COUNT_COLUMNS = [
    "time_in_hospital", "num_medications", "num_lab_procedures", "num_procedures",
    "number_outpatient", "number_emergency", "number_inpatient",
]

FEATURE_COLUMNS = [
    "target", *COUNT_COLUMNS, "utilization_total", "meds_per_day",
    "procedures_per_day", "diabetesmed_flag", "insulin_used_flag",
    "med_changed_flag", "high_inpatient_flag", "age_mid", "gender", "race",
    "insulin", "change_flag", "diabetesMed", "diag1_grp", "diag2_grp", "diag3_grp",
]

ID_COLUMNS = ["encounter_id", "patient_nbr"]
TARGET = "target"

NUMERIC_FEATURES = FEATURE_COLUMNS[1:16]
CATEGORICAL_FEATURES = FEATURE_COLUMNS[16:]

# Types of the feature table columns, as the CSV hand-off reads them back.
FEATURES = _struct(
    ("target", L), *((c, L) for c in COUNT_COLUMNS), ("utilization_total", L),
    ("meds_per_day", D), ("procedures_per_day", D), ("diabetesmed_flag", L),
    ("insulin_used_flag", L), ("med_changed_flag", L), ("high_inpatient_flag", L),
    ("age_mid", L), *((c, S) for c in CATEGORICAL_FEATURES),
)
