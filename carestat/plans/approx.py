"""Approximate aggregates for very large admission tables.

Sketch-based aggregates keep a fixed-size state per group whatever the
number of rows or distinct values, and merge map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.plans.cleaning import dimension

DISTINCT_RSD = 0.01  # HyperLogLog++ relative standard deviation
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def approx_distinct_patients(clean_admissions: DataFrame) -> DataFrame:
    """An estimate of the distinct admitted patients beside the exact admission count."""
    return clean_admissions.agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).cast("bigint").alias("approx_total_patients"),
        F.count(F.lit(1)).cast("bigint").alias("total_admissions"))


def approx_department_bill_median(current: DataFrame) -> DataFrame:
    """Per department: exact bill count and an approximate median bill (one of its bills)."""
    bills = current.where(F.col("department_id").isNotNull() & F.col("billing_amount").isNotNull())
    return bills.groupBy("department_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bills"),
        F.percentile_approx("billing_amount", 0.5, QUANTILE_ACCURACY).alias("approx_median"))


def approx_stay_quartiles(clean_admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department name: exact stay count and approximate quartiles (each one of its stays)."""
    joined = (clean_admissions.where(F.col("length_of_stay").isNotNull())
              .join(dimension(departments), on="department_id", how="inner"))
    q = F.percentile_approx("length_of_stay", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = joined.groupBy("department_name").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return out.select("department_name", "n",
                      F.col("_q")[0].cast("int").alias("approx_q1"),
                      F.col("_q")[1].cast("int").alias("approx_median"),
                      F.col("_q")[2].cast("int").alias("approx_q3"))
