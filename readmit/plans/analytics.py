"""Readmission analytics over the feature and encounter tables, exact and approximate.

Exact reports: readmission rate per primary-diagnosis group, a rollup by age
and gender, the most common diagnosis codes, each patient's visit history and
the monthly readmission trend. Approximate reports trade a stated error for a
single pass with bounded memory: distinct patients per month (HyperLogLog++),
stay quantiles (Greenwald-Khanna summaries) and the codes holding at least 1 %
of diagnosis rows.

Calendar months and days are taken in UTC from the timestamps' epoch
microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readmit import schemas
from readmit.operators.dedup import dedup
from readmit.operators.history import prior_events
from readmit.plans import clean as clean_plan
from readmit.plans import features as feature_plan
from readmit.session import checkpoint_root
from readmit.sources.tables import read_table, table_path

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def _rate(readmitted: Column, n: Column) -> Column:
    return F.when(n > 0, readmitted.cast("double") / n)


def _raw_encounters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_table(spark, table_path(raw_dir, "encounters"), schemas.ENCOUNTERS_RAW)


def encounter_survivors(raw_encounters: DataFrame) -> DataFrame:
    """Deduplicated encounters (latest landed version) keeping the admission time."""
    keys = schemas.KEYS["encounters"]
    order = [c for c in raw_encounters.columns if c not in keys and c != schemas.LOAD_TIME]
    return dedup(raw_encounters, keys, order_by=order, latest=schemas.LOAD_TIME,
                 keep=[*schemas.JOB_COLUMNS["encounters"], "admitted_at"])


# -- feature-table reports --------------------------------------------------------


def rate_by_group(features: DataFrame, group: str, label: str = "target") -> DataFrame:
    """``group, n, readmitted, rate`` per distinct value of ``group``."""
    n = F.count(F.lit(1)).cast("bigint")
    readmitted = F.count_if(F.col(label) == 1).cast("bigint")
    return features.groupBy(group).agg(n.alias("n"), readmitted.alias("readmitted")) \
        .select(group, "n", "readmitted", _rate(F.col("readmitted"), F.col("n")).alias("rate"))


def readmission_rate_by_diag_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Readmission rate for each primary-diagnosis group of the feature table."""
    return rate_by_group(feature_plan.features(spark, raw_dir), "diag1_grp")


def rollup_rates(features: DataFrame, outer: str, inner: str,
                 label: str = "target") -> DataFrame:
    """Rates per ``(outer, inner)``, per ``outer`` and overall, told apart by ``level``.

    Level 0 is the full grouping, 1 the subtotal per ``outer`` and 2 the total;
    a NULL group value is its own group at every level.
    """
    gid = F.grouping_id(outer, inner)
    level = F.when(gid == 0, F.lit(0)).when(gid == 1, F.lit(1)).otherwise(F.lit(2))
    return (features.rollup(outer, inner)
            .agg(level.alias("level"),
                 F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.count_if(F.col(label) == 1).cast("bigint").alias("readmitted"))
            .select(F.col("level").cast("int"), outer, inner, "n", "readmitted",
                    _rate(F.col("readmitted"), F.col("n")).alias("rate")))


def readmission_rollup_age_gender(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Readmission counts and rate by age midpoint and gender, with subtotals and a total."""
    return rollup_rates(feature_plan.features(spark, raw_dir), "age_mid", "gender")


def rate_by_utilization(features: DataFrame, label: str = "target") -> DataFrame:
    """Readmission per prior-utilisation count, with the share of rows at or above it.

    ``share_at_or_above`` is what a rule ``utilization_total >= k`` would flag
    on its own; the running total is taken over the grouped table, one row per
    distinct count.
    """
    grouped = rate_by_group(features, "utilization_total", label)
    at_or_above = Window.orderBy(F.col("utilization_total").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy())
    return (grouped.select("utilization_total", "n", "readmitted", "rate",
                           (F.sum("n").over(at_or_above) / total).alias("share_at_or_above"))
            .orderBy("utilization_total"))


def readmission_rate_by_utilization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Readmission rate for each prior-utilisation count of the feature table."""
    return rate_by_utilization(feature_plan.features(spark, raw_dir))


def monthly_feature_means(keyed: DataFrame, survivors: DataFrame,
                          cols=tuple(schemas.NUMERIC_FEATURES)) -> DataFrame:
    """``month, feature, n, n_missing, mean`` of every numeric feature per admission month.

    Feature rows are joined to their encounter's admission time on
    ``encounter_id`` (both sides are already partitioned by it), unpivoted to
    ``(month, feature, value)`` and averaged; a shift in a mean flags a
    change in a source before a model is retrained on it.
    """
    admitted = survivors.filter(F.col("encounter_id").isNotNull()
                                & F.col("admitted_at").isNotNull()) \
        .select("encounter_id", utc_month("admitted_at").alias("month"))
    rows = keyed.select("encounter_id", *cols).join(admitted, "encounter_id")
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
             for c in cols]
    long = rows.select("month", F.inline(F.array(*pairs)))
    return (long.groupBy("month", "feature")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.count_if(F.col("value").isNull()).cast("bigint").alias("n_missing"),
                 F.avg("value").alias("mean"))
            .orderBy("month", "feature"))


def feature_drift_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly mean of each numeric feature, by admission month."""
    raw = clean_plan.read_raw(spark, raw_dir)
    keyed = feature_plan.build_features(clean_plan.build_clean(raw), keep_ids=True)
    return monthly_feature_means(keyed, encounter_survivors(raw.encounters))


# -- diagnosis codes --------------------------------------------------------------


def top_codes(diagnoses: DataFrame, k: int = 20) -> DataFrame:
    """``rank, diag_code, encounters``: the ``k`` codes on most distinct encounters.

    The distinct count shuffles on ``(code, encounter)`` pairs, so a code
    holding a tenth of all rows is spread over many tasks. The top ``k`` are
    taken per partition and merged, never by a global sort of every code.
    """
    per_code = (diagnoses.filter(F.col("diag_code").isNotNull()
                                 & F.col("encounter_id").isNotNull())
                .groupBy("diag_code")
                .agg(F.count_distinct("encounter_id").cast("bigint").alias("encounters")))
    top = per_code.orderBy(F.col("encounters").desc(), F.col("diag_code").asc()).limit(k)
    ranked = Window.orderBy(F.col("encounters").desc(), F.col("diag_code").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"),
                      "diag_code", "encounters")


def top_diagnosis_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The twenty diagnosis codes on the most encounters, after deduplication."""
    return top_codes(clean_plan.dedup_diagnoses(spark, raw_dir), 20)


def frequent_codes(diagnoses: DataFrame, share: float = 0.01) -> DataFrame:
    """``diag_code, rows_est`` for codes holding at least ``share`` of non-NULL code rows.

    One pass over the rows: a grouped count with partial aggregation before
    the shuffle, so each task ships one row per code it saw. The per-code
    table is checkpointed; its total (one number) sets the threshold. Counts
    are exact, which is within any stated error.
    """
    checkpoint_root(diagnoses.sparkSession)
    per_code = (diagnoses.filter(F.col("diag_code").isNotNull()).groupBy("diag_code")
                .agg(F.count(F.lit(1)).alias("_n"))
                .checkpoint(eager=True))
    total = per_code.agg(F.sum("_n")).first()[0] or 0
    return (per_code.filter(F.col("_n") >= F.lit(share * total))
            .select("diag_code", F.col("_n").cast("double").alias("rows_est")))


def approx_top_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Diagnosis codes holding at least 1 % of raw diagnosis rows, with their counts."""
    raw = read_table(spark, table_path(raw_dir, "diagnoses"), schemas.DIAGNOSES_RAW,
                     ["diag_code"])
    return frequent_codes(raw, 0.01)


# -- encounter history and trends -------------------------------------------------


def visit_history(encounters: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """``encounter_id, patient_nbr, prior_stays, days_since_prev`` per encounter.

    Uses :func:`readmit.operators.history.prior_events`, which splits a
    patient with very many stays into time slices instead of one task.
    """
    base = encounters.filter(F.col("encounter_id").isNotNull()
                             & F.col("patient_nbr").isNotNull()
                             & F.col("admitted_at").isNotNull()) \
        .select("encounter_id", "patient_nbr", "admitted_at")
    hist = prior_events(base, "patient_nbr", "admitted_at", slice_seconds)
    days = (F.unix_micros(F.col("admitted_at")) - F.col("prev_ts_micros")) \
        .cast("double") / F.lit(float(MICROS_PER_DAY))
    return hist.select("encounter_id", "patient_nbr",
                       F.col("prior_count").alias("prior_stays"),
                       days.alias("days_since_prev"))


def patient_visit_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earlier stays of the same patient and days since the previous one, per encounter."""
    return visit_history(encounter_survivors(_raw_encounters(spark, raw_dir)))


def rate_by_prior_stays(keyed: DataFrame, history: DataFrame) -> DataFrame:
    """``prior_stays, n, readmitted, rate``: readmission by the patient's earlier stays.

    Feature rows are joined to :func:`visit_history` on ``encounter_id``; both
    sides are keyed by it, so the join is one-to-one and cannot be skewed.
    """
    joined = keyed.select("encounter_id", "target") \
        .join(history.select("encounter_id", "prior_stays"), "encounter_id")
    return rate_by_group(joined, "prior_stays").orderBy("prior_stays")


def readmission_rate_by_prior_stays(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Readmission rate by the number of the patient's earlier stays."""
    raw = clean_plan.read_raw(spark, raw_dir)
    keyed = feature_plan.build_features(clean_plan.build_clean(raw), keep_ids=True)
    return rate_by_prior_stays(keyed, visit_history(encounter_survivors(raw.encounters)))


def diagnosis_group_pairs(diagnoses: DataFrame, encounters: DataFrame) -> DataFrame:
    """Pairs of diagnosis groups found on one encounter, with their readmission rate and lift.

    Both tables hold one row per key. An encounter has as many groups as diagnosis positions at
    most, so its pairs are few. The row of the NULL group counts all encounters.
    """
    grouped = (diagnoses.filter(F.col("encounter_id").isNotNull() & F.col("diag_code").isNotNull())
               .groupBy("encounter_id")
               .agg(F.collect_set(F.substring("diag_code", 1, 3)).alias("groups"))
               .join(encounters.select("encounter_id", "readmitted_label"), "encounter_id"))
    n = F.count(F.lit(1)).cast("bigint")
    single = (grouped.select(F.explode(F.array_append("groups", F.lit(None))).alias("grp"))
              .groupBy("grp").agg(n.alias("n"))
              .withColumn("total", F.max(F.when(F.col("grp").isNull(), F.col("n"))).over(Window.partitionBy())))
    pairs = (grouped.withColumn("group_a", F.explode("groups"))
             .withColumn("group_b", F.explode(F.filter("groups", lambda g: g > F.col("group_a"))))
             .groupBy("group_a", "group_b")
             .agg(n.alias("encounters"), F.count_if(F.col("readmitted_label") == 1).cast("bigint").alias("readmitted")))
    a = single.select(F.col("grp").alias("group_a"), F.col("n").cast("double").alias("n_a"), "total")
    b = single.select(F.col("grp").alias("group_b"), F.col("n").alias("n_b"))
    return pairs.join(a, "group_a").join(b, "group_b").select(
        "group_a", "group_b", "encounters", "readmitted", _rate(F.col("readmitted"), F.col("encounters")).alias("rate"),
        (F.col("encounters").cast("double") * F.col("total") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def comorbidity_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Diagnosis groups that occur together, how much more often than by chance, and readmission."""
    return diagnosis_group_pairs(clean_plan.dedup_diagnoses(spark, raw_dir),
                                 clean_plan.clean_encounters(spark, raw_dir))


def monthly_trend(survivors: DataFrame) -> DataFrame:
    """``month, encounters, readmitted, rate`` per UTC admission month, sorted."""
    label = F.coalesce(F.col("readmitted_label"), F.lit(0))
    return (survivors.filter(F.col("encounter_id").isNotNull()
                             & F.col("admitted_at").isNotNull())
            .groupBy(utc_month("admitted_at").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("encounters"),
                 F.count_if(label == 1).cast("bigint").alias("readmitted"))
            .select("month", "encounters", "readmitted",
                    _rate(F.col("readmitted"), F.col("encounters")).alias("rate"))
            .orderBy("month"))


def monthly_readmission_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Encounters and readmission rate per calendar month of admission."""
    return monthly_trend(encounter_survivors(_raw_encounters(spark, raw_dir)))


# -- approximate estimates --------------------------------------------------------


def distinct_per_month(encounters: DataFrame, value: str = "patient_nbr",
                       rsd: float = 0.01) -> DataFrame:
    """``month, patients_est``: HyperLogLog++ estimate of distinct ``value`` per month.

    ``rsd`` is the relative standard deviation of the sketch; each task keeps
    one fixed-size sketch per month, whatever the number of rows.
    """
    return (encounters.filter(F.col(value).isNotNull() & F.col("admitted_at").isNotNull())
            .groupBy(utc_month("admitted_at").alias("month"))
            .agg(F.approx_count_distinct(value, rsd).cast("double").alias("patients_est"))
            .orderBy("month"))


def approx_distinct_patients_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct patients admitted per month, from raw encounter rows."""
    return distinct_per_month(_raw_encounters(spark, raw_dir))


STAY_FEATURES = ("time_in_hospital", "num_medications", "num_lab_procedures")
QUANTILES = (0.5, 0.9, 0.99)


def approx_quantiles(df: DataFrame, cols=STAY_FEATURES, qs=QUANTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """``feature, q, value`` from one aggregation of quantile summaries.

    Rank error is at most ``1 / accuracy`` of the row count; every value
    returned occurs in its column.
    """
    summary = df.agg(*(F.percentile_approx(c, list(qs), accuracy).alias(c) for c in cols))
    rows = [F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"),
                     F.col(c)[i].cast("double").alias("value"))
            for c in cols for i, q in enumerate(qs)]
    return summary.select(F.inline(F.array(*rows)))


def approx_stay_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of stay length and treatment counts."""
    return approx_quantiles(clean_plan.clean_table(spark, raw_dir))


# -- the same results as DuckDB SQL over views patients, encounters, treatments, diagnoses

_F = feature_plan.FEATURE_CTES
_KEEP = ", ".join(f'"{c}"' for c in [*schemas.JOB_COLUMNS["encounters"], "admitted_at"])
_REST = [c for c in schemas.ENCOUNTERS_RAW.fieldNames()
         if c not in ("encounter_id", schemas.LOAD_TIME)]
_ORDER = ", ".join([f"{schemas.LOAD_TIME} DESC NULLS LAST"]
                   + [f'"{c}" ASC NULLS LAST' for c in _REST])
SURVIVORS_CTE = f"""survivors AS (
  SELECT {_KEEP} FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY {_ORDER})
                       AS rn FROM encounters) WHERE rn = 1)"""

READMISSION_RATE_BY_DIAG_GROUP_SQL = f"""WITH {_F}
SELECT diag1_grp, count(*)::BIGINT AS n, count(*) FILTER (WHERE target = 1)::BIGINT AS readmitted,
       (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS rate
FROM diabetes_features GROUP BY diag1_grp"""

READMISSION_ROLLUP_AGE_GENDER_SQL = f"""WITH {_F}
SELECT (CASE grouping(age_mid, gender) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INTEGER AS level,
       age_mid, gender, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE target = 1)::BIGINT AS readmitted,
       (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS rate
FROM diabetes_features GROUP BY ROLLUP (age_mid, gender)"""

TOP_DIAGNOSIS_CODES_SQL = f"""WITH {clean_plan.STAGE_CTES},
per_code AS (
  SELECT diag_code, count(DISTINCT encounter_id)::BIGINT AS encounters FROM diagnoses_dedup
  WHERE diag_code IS NOT NULL AND encounter_id IS NOT NULL GROUP BY diag_code)
SELECT (row_number() OVER (ORDER BY encounters DESC, diag_code ASC))::INTEGER AS rank,
       diag_code, encounters
FROM per_code ORDER BY encounters DESC, diag_code ASC LIMIT 20"""

PATIENT_VISIT_HISTORY_SQL = f"""WITH {SURVIVORS_CTE},
base AS (SELECT encounter_id, patient_nbr, epoch_us(admitted_at) AS us FROM survivors
         WHERE encounter_id IS NOT NULL AND patient_nbr IS NOT NULL AND admitted_at IS NOT NULL)
SELECT encounter_id, patient_nbr,
       (rank() OVER (PARTITION BY patient_nbr ORDER BY us) - 1)::BIGINT AS prior_stays,
       (us - max(us) OVER (PARTITION BY patient_nbr ORDER BY us
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::DOUBLE
         / 86400000000.0 AS days_since_prev
FROM base"""

MONTHLY_READMISSION_TREND_SQL = f"""WITH {SURVIVORS_CTE}
SELECT CAST(date_trunc('month', DATE '1970-01-01'
              + CAST(floor(epoch_us(admitted_at) / 86400000000) AS INTEGER)) AS DATE) AS month,
       count(*)::BIGINT AS encounters,
       count(*) FILTER (WHERE coalesce(readmitted_label, 0) = 1)::BIGINT AS readmitted,
       (count(*) FILTER (WHERE coalesce(readmitted_label, 0) = 1))::DOUBLE / count(*) AS rate
FROM survivors WHERE encounter_id IS NOT NULL AND admitted_at IS NOT NULL
GROUP BY 1 ORDER BY 1"""

READMISSION_RATE_BY_UTILIZATION_SQL = f"""WITH {_F},
g AS (SELECT utilization_total, count(*)::BIGINT AS n,
             count(*) FILTER (WHERE target = 1)::BIGINT AS readmitted
      FROM diabetes_features GROUP BY utilization_total)
SELECT utilization_total, n, readmitted, readmitted::DOUBLE / n AS rate,
       sum(n) OVER (ORDER BY utilization_total DESC ROWS BETWEEN UNBOUNDED PRECEDING
                    AND CURRENT ROW)::DOUBLE / sum(n) OVER () AS share_at_or_above
FROM g ORDER BY utilization_total"""

_MONTH = ("CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(s.admitted_at) "
          "/ 86400000000) AS INTEGER)) AS DATE)")
FEATURE_DRIFT_BY_MONTH_SQL = f"""WITH {_F}, {SURVIVORS_CTE},
rows AS (SELECT {_MONTH} AS month, f.* FROM features_keyed f JOIN survivors s
         ON s.encounter_id = f.encounter_id WHERE s.admitted_at IS NOT NULL),
long AS ({" UNION ALL ".join(
    f"SELECT month, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM rows"
    for c in schemas.NUMERIC_FEATURES)})
SELECT month, feature, count(*)::BIGINT AS n, count(*) FILTER (WHERE value IS NULL)::BIGINT
       AS n_missing, avg(value) AS mean
FROM long GROUP BY month, feature ORDER BY month, feature"""

READMISSION_RATE_BY_PRIOR_STAYS_SQL = f"""WITH {_F},
history AS ({PATIENT_VISIT_HISTORY_SQL})
SELECT h.prior_stays, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE f.target = 1)::BIGINT AS readmitted,
       (count(*) FILTER (WHERE f.target = 1))::DOUBLE / count(*) AS rate
FROM features_keyed f JOIN history h ON h.encounter_id = f.encounter_id
GROUP BY h.prior_stays ORDER BY h.prior_stays"""

COMORBIDITY_PAIRS_SQL = f"""
WITH d AS ({clean_plan.DEDUP_DIAGNOSES_SQL}), e AS ({clean_plan.CLEAN_ENCOUNTERS_SQL}),
g AS (SELECT DISTINCT e.encounter_id, e.readmitted_label, substring(d.diag_code, 1, 3) AS grp
      FROM d JOIN e ON d.encounter_id = e.encounter_id WHERE d.diag_code IS NOT NULL),
s AS (SELECT grp, count(*) AS n FROM g GROUP BY grp)
SELECT x.grp AS group_a, y.grp AS group_b, count(*) AS encounters,
       count(*) FILTER (WHERE x.readmitted_label = 1) AS readmitted,
       count(*) FILTER (WHERE x.readmitted_label = 1) / count(*)::DOUBLE AS rate,
       count(*)::DOUBLE * (SELECT count(DISTINCT encounter_id) FROM g)
         / ((SELECT n FROM s WHERE s.grp = x.grp)::DOUBLE * (SELECT n FROM s WHERE s.grp = y.grp)) AS lift
FROM g x JOIN g y ON x.encounter_id = y.encounter_id AND x.grp < y.grp
GROUP BY x.grp, y.grp
"""
