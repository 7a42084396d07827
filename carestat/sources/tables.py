"""Reading the hospital tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carestat.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference from the files).

    The read is lazy: Catalyst prunes unused columns and pushes filters into
    the Parquet scan of whatever query consumes it.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw hospital tables as the cleaning jobs receive them."""

    departments: DataFrame
    doctors: DataFrame
    patients: DataFrame
    admissions: DataFrame


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(
        departments=read_table(spark, data_dir, "departments"),
        doctors=read_table(spark, data_dir, "doctors"),
        patients=read_table(spark, data_dir, "patients"),
        admissions=read_table(spark, data_dir, "admissions"),
    )
