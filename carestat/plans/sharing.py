"""Exporting admissions for outside analysts so that no patient can be recognised.

Patients are known by age group, gender and city. Where fewer than ``k``
patients share all three, the city is withheld; where that does not suffice, the
rows are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.domain import PLACEHOLDER_PATIENT
from carestat.operators.lookup import broadcast_if_small
from carestat.sources.csv import write_csv

TRAITS = ["age_group", "gender", "city"]
SHARED_COLUMNS = ["patient_key", *TRAITS, "department_name", "diagnosis", "admission_type", "admission_year",
                  "length_of_stay", "billing_amount", "insurance_type", "discharge_status", "readmitted_within_30_days"]
K = 10


def patient_key(secret: Column) -> Column:
    """A text that stands for the patient and can only be computed with the secret."""
    inner = F.sha2(F.concat(secret, F.lit(":"), F.col("patient_id").cast("string")), 256)
    return F.sha2(F.concat(secret, F.lit(":"), inner), 256)


def _join_traits(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on the traits, null being equal to null."""
    named = right.select(*[F.col(c).alias(f"_{c}") for c in TRAITS], *[c for c in right.columns if c not in TRAITS])
    same = reduce(Column.__and__, [left[c].eqNullSafe(named[f"_{c}"]) for c in TRAITS])
    return left.join(named, same).drop(*[f"_{c}" for c in TRAITS])


def published_cities(people: DataFrame, k: int = K) -> DataFrame:
    """The groups of traits that may be shared, and ``published_city``, null where it is withheld.

    ``people`` holds each patient_id once per group of traits.
    """
    sizes = people.groupBy(*TRAITS).agg((F.count("*") >= k).alias("_enough"))
    blurred = sizes.withColumn("published_city", F.when(F.col("_enough"), F.col("city"))).drop("_enough")
    again = _join_traits(people, broadcast_if_small(blurred)).select(
        "age_group", "gender", F.col("published_city").alias("city"), "patient_id").distinct()
    large = again.groupBy(*TRAITS).agg(F.count("*").alias("_patients")).where(F.col("_patients") >= k).drop("_patients")
    renamed = blurred.select("age_group", "gender", F.col("published_city").alias("city"), F.col("city").alias("_original"))
    return _join_traits(renamed, large).select(
        "age_group", "gender", F.col("_original").alias("city"), F.col("city").alias("published_city"))


def deidentify(rows: DataFrame, secret: str, k: int = K) -> DataFrame:
    """Rows of the flat export with patients made unrecognisable.

    Rows of the placeholder for unidentified patients stay as they are, without
    a key. ``rows`` are read several times, so pass stored ones.
    """
    spark = rows.sparkSession
    # as a row of data the secret does not show in plans and event logs
    hidden = F.broadcast(spark.createDataFrame([(secret,)], "_secret string"))
    known = rows.where(F.col("patient_id") != PLACEHOLDER_PATIENT)
    people = known.select(*TRAITS, "patient_id").distinct().checkpoint()
    groups = published_cities(people, k).checkpoint()
    shared = _join_traits(known, broadcast_if_small(groups)).withColumn("city", F.col("published_city")).crossJoin(hidden)
    nobody = rows.where(F.col("patient_id") == PLACEHOLDER_PATIENT).withColumn("patient_key", F.lit(None).cast("string"))
    return shared.withColumn("patient_key", patient_key(F.col("_secret"))).select(*SHARED_COLUMNS).unionByName(
        nobody.select(*SHARED_COLUMNS))


def export_deidentified(flat: DataFrame, root: str, secret: str, k: int = K) -> tuple[DataFrame, int]:
    """Write the shareable rows as a headed CSV file set; return them and the number of rows left out."""
    rows = flat.select("patient_id", *[c for c in SHARED_COLUMNS if c != "patient_key"]).checkpoint()
    shared = deidentify(rows, secret, k).checkpoint()
    write_csv(shared, root)
    return shared, rows.count() - shared.count()
