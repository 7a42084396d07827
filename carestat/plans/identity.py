"""Find patient ids that stand for one person, and re-point their admissions.

Cleaning drops patient rows that repeat an earlier one in name, age, gender and
city. Their admissions would then belong to no patient. Here the ids of such
rows form a group, and admissions move to the group's smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.operators.components import component_labels
from carestat.operators.lookup import broadcast_if_small
from carestat.plans.cleaning import PATIENT_DEDUP_KEYS, current_admissions
from carestat.session import shared_dir
from carestat.sources import store


def identity_links(patients: DataFrame) -> DataFrame:
    """``a``, ``b``: each patient_id and the smallest one with an equal row, where they differ.

    One link per row keeps a group of any size connected; pairs are never built.
    Rows are told apart by a 128-bit hash of the compared columns, nulls
    included, so that a row many ids share is reduced before the shuffle.
    """
    row = F.md5(F.to_json(F.struct(*PATIENT_DEDUP_KEYS)))
    rows = patients.select("patient_id", row.alias("row")).distinct()
    lowest = rows.groupBy("row").agg(F.min("patient_id").alias("b"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return rows.join(lowest, "row").where("patient_id <> b").select(F.col("patient_id").alias("a"), "b")


def patient_identities(patients: DataFrame) -> DataFrame:
    """patient_id, master_patient_id (the smallest id of its group) and group_size, one row per distinct id.

    Ids joined by a chain of equal rows are one group; an id without links is its own.
    """
    shared_dir(patients.sparkSession)  # make sure checkpoints have a home
    labels = component_labels(identity_links(patients)).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = labels.join(sizes, "label").select(F.col("node").alias("patient_id"), "label", "group_size")
    return patients.select("patient_id").distinct().join(grouped, "patient_id", "left").select(
        "patient_id", F.coalesce("label", "patient_id").alias("master_patient_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))


def repoint_admissions(admissions: DataFrame, identities: DataFrame) -> DataFrame:
    """Admissions with patient_id replaced by its master; ids without a patient row stay."""
    moved = identities.where("patient_id <> master_patient_id").select("patient_id", "master_patient_id")
    return admissions.join(broadcast_if_small(moved), "patient_id", "left").withColumn(
        "patient_id", F.coalesce("master_patient_id", "patient_id")).select(*admissions.columns)


def resolve_patient_identities(patients: DataFrame, admissions: DataFrame, out_root: str) -> DataFrame:
    """Store the identities and the re-pointed current admissions together; return the stored identities."""
    spark = patients.sparkSession
    identities = patient_identities(patients).checkpoint()
    folder = store.replace_together({
        "patient_identities": identities,
        "admissions": repoint_admissions(current_admissions(admissions), identities)}, out_root)
    return spark.read.schema(identities.schema).parquet(f"{folder}/patient_identities")


# Reference SQL (DuckDB): follow the links from every id to all it can reach.
PATIENT_IDENTITIES_SQL = """
WITH RECURSIVE rows AS (SELECT DISTINCT patient_id, name, age, gender, city FROM patients),
links AS (
    SELECT DISTINCT patient_id AS a, min(patient_id) OVER (PARTITION BY name, age, gender, city) AS b FROM rows
),
steps AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
    SELECT DISTINCT a AS patient_id, a AS other FROM links
    UNION
    SELECT r.patient_id, s.b FROM reach r JOIN steps s ON r.other = s.a
)
SELECT patient_id, min(other) AS master_patient_id, count(*) AS group_size FROM reach GROUP BY patient_id
"""
