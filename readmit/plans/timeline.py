"""Tables that depend on when things happened: what was known at a time, and episodes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readmit import schemas
from readmit.functions import text
from readmit.operators.dedup import dedup
from readmit.operators.history import DAY, as_of_join, earlier_max
from readmit.plans import clean as clean_plan
from readmit.plans import features as feature_plan
from readmit.sources.tables import RawTables, read_raw, read_table, table_path


def point_in_time_features(raw: RawTables, delay_days: float = 7) -> DataFrame:
    """Keyed features of each encounter from the rows that had landed ``delay_days`` after its first row.

    That time is ``as_of``. Only ``target`` is the label as known today, since outcomes become known later. An
    encounter whose patient or treatment had not landed by then is left out. Patients are looked up as of
    each encounter, so two encounters of one patient may show different ages.
    """
    delay = F.expr(f"make_dt_interval(0, 0, 0, {delay_days * 86400})")
    as_of = raw.encounters.where("encounter_id is not null").groupBy("encounter_id").agg((F.min(schemas.LOAD_TIME) + delay).alias("as_of"))

    def known(name: str) -> DataFrame:
        rows = getattr(raw, name)
        landed = rows.join(as_of, "encounter_id").where(F.col(schemas.LOAD_TIME) <= F.col("as_of"))
        return clean_plan.dedup_raw(landed.select(*rows.columns), name)

    stays = (clean_plan.encounters_clean(known("encounters")).drop("readmitted_label")
             .join(clean_plan.treatments_clean(known("treatments")), "encounter_id")
             .join(clean_plan.diagnoses_wide(known("diagnoses")), "encounter_id", "left")
             .join(as_of, "encounter_id"))
    labels = clean_plan.encounters_clean(clean_plan.dedup_raw(raw.encounters, "encounters")).select("encounter_id", "readmitted_label")
    versions = dedup(raw.patients, ["patient_nbr", schemas.LOAD_TIME], latest=None)
    found = as_of_join(stays.join(labels, "encounter_id"), versions.select("patient_nbr", "age", "gender", "race", schemas.LOAD_TIME),
                       "patient_nbr", "as_of", schemas.LOAD_TIME)
    filled = found.withColumns({**{c: text.clean_categorical(c) for c in ("age", "gender", "race")},
                                **{f"diag_{i}": text.fill_code(f"diag_{i}") for i in (1, 2, 3)}})
    return filled.select("encounter_id", "patient_nbr", "as_of", *feature_plan.feature_columns())


def point_in_time_feature_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Training rows from what had landed seven days after each stay's first row."""
    return point_in_time_features(read_raw(spark, raw_dir))


def episodes_of_care(stays: DataFrame, within_days: float = 30) -> DataFrame:
    """Merge each patient's overlapping or touching stays, and find episodes that another follows soon.

    ``stays`` has one row per stay: ``patient_nbr``, ``admitted_at``, ``time_in_hospital`` in days of 24 hours and
    ``readmitted_label``. Stays without patient or admission time are left out; a NULL or negative length counts
    as 0. A stay opens an episode if it begins after all earlier stays have ended.
    """
    known = (stays.where("patient_nbr is not null and admitted_at is not null")
             .withColumn("start", F.unix_micros("admitted_at"))
             .withColumn("end", F.col("start") + F.greatest(F.coalesce("time_in_hospital", F.lit(0)), F.lit(0)) * F.lit(DAY))
             .select("patient_nbr", "start", "end", "readmitted_label"))
    opened = (earlier_max(known, "patient_nbr", "start", F.col("end"), "ended")
              .withColumn("opens", F.when(F.col("ended").isNull() | (F.col("start") > F.col("ended")), F.col("start"))))
    episodes = (earlier_max(opened, "patient_nbr", "start", F.col("opens"), "opened")
                .groupBy("patient_nbr", F.coalesce("opens", "opened").alias("start"))
                .agg(F.max("end").alias("end"), F.count("*").alias("stays"), F.count_if(F.col("readmitted_label") == 1).alias("labelled")))
    # Looking back along negative times finds the next start.
    later = earlier_max(episodes.withColumn("back", -F.col("start")), "patient_nbr", "back", F.col("back"), "next")
    days = (-F.col("next") - F.col("end")) / F.lit(float(DAY))
    return later.select("patient_nbr", F.timestamp_micros("start").alias("episode_start"), F.timestamp_micros("end").alias("episode_end"),
                        "stays", "labelled", days.alias("days_to_next"), F.when(days <= within_days, 1).otherwise(0).alias("readmitted_30d"))


def readmission_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Episodes of care from the latest version of every encounter."""
    rows = read_table(spark, table_path(raw_dir, "encounters"), schemas.RAW_SCHEMAS["encounters"])
    latest = dedup(rows.where("encounter_id is not null"), ["encounter_id"], latest=schemas.LOAD_TIME)
    return episodes_of_care(latest)


READMISSION_EPISODES_SQL = """
WITH latest AS (
  SELECT * FROM encounters WHERE encounter_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY loaded_at DESC, patient_nbr NULLS LAST, time_in_hospital NULLS LAST,
    number_outpatient NULLS LAST, number_emergency NULLS LAST, number_inpatient NULLS LAST, readmitted_label NULLS LAST, admitted_at NULLS LAST) = 1),
stays AS (
  SELECT patient_nbr, readmitted_label, epoch_us(admitted_at) AS s,
         epoch_us(admitted_at) + greatest(coalesce(time_in_hospital, 0), 0) * 86400000000 AS e
  FROM latest WHERE patient_nbr IS NOT NULL AND admitted_at IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY patient_nbr ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM stays),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY patient_nbr ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS episode FROM marked),
episodes AS (
  SELECT patient_nbr, min(s) AS s, max(e) AS e, count(*) AS stays, count(*) FILTER (WHERE readmitted_label = 1) AS labelled
  FROM numbered GROUP BY patient_nbr, episode),
followed AS (SELECT *, (lead(s) OVER (PARTITION BY patient_nbr ORDER BY s) - e) / 86400000000.0::DOUBLE AS days FROM episodes)
SELECT patient_nbr, make_timestamptz(s) AS episode_start, make_timestamptz(e) AS episode_end, stays, labelled,
       days AS days_to_next, CASE WHEN days <= 30 THEN 1 ELSE 0 END AS readmitted_30d
FROM followed
"""
