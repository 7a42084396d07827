"""Give every category one spelling.

Case and white space variants of a category split groups and get model codes of
their own. The most frequent spelling of each category replaces the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestat.operators.lookup import broadcast_if_small
from carestat.plans.cleaning import current_admissions, with_clean_tables
from carestat.session import shared_dir
from carestat.sources import store

CATEGORY_COLUMNS = {"admissions": ["diagnosis", "admission_type", "insurance_type", "discharge_status"],
                    "patients": ["gender", "city"]}

# The characters that Unicode counts as white space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def category_spellings(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, stored_value, canonical_value and row_count per distinct value.

    Values that are equal without outer white space and in lower case are one
    category; canonical_value is its spelling with the most rows (ties: the
    smallest by code point).
    """
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in CATEGORY_COLUMNS[table_name]])))
    counts = values.where("stored_value IS NOT NULL").groupBy("column_name", "stored_value").agg(
        F.count(F.lit(1)).alias("row_count"))
    spelled = counts.withColumn("_spelling", F.btrim("stored_value", F.lit(WHITE_SPACE)))
    category = [F.col("column_name"), F.lower("_spelling")]
    rows = F.sum("row_count").over(Window.partitionBy("column_name", "_spelling"))
    best = F.min(F.struct(-F.col("_rows"), "_spelling")).over(Window.partitionBy(*category))
    return spelled.withColumn("_rows", rows).select(
        F.lit(table_name).alias("table_name"), "column_name", "stored_value",
        best["_spelling"].alias("canonical_value"), "row_count")


def with_canonical_values(df: DataFrame, spellings: DataFrame, table_name: str) -> DataFrame:
    """The table with every category in its canonical spelling; nulls stay."""
    out = df
    changed = spellings.where((F.col("table_name") == table_name) & (F.col("stored_value") != F.col("canonical_value")))
    for column in CATEGORY_COLUMNS[table_name]:
        table = changed.where(F.col("column_name") == column).select(F.col("stored_value").alias(column), "canonical_value")
        out = out.join(broadcast_if_small(table), column, "left").withColumn(
            column, F.coalesce("canonical_value", column)).drop("canonical_value")
    return out.select(*df.columns)


def harmonize_categories(admissions: DataFrame, patients: DataFrame, out_root: str) -> DataFrame:
    """Store current admissions and patients in canonical spelling; return the spellings, stored beside them."""
    shared_dir(patients.sparkSession)  # make sure checkpoints have a home
    current = current_admissions(admissions)
    spellings = category_spellings(current, "admissions").unionByName(category_spellings(patients, "patients")).checkpoint()
    folder = store.replace_together({
        "category_spellings": spellings,
        "admissions": with_canonical_values(current, spellings, "admissions"),
        "patients": with_canonical_values(patients, spellings, "patients")}, out_root)
    return patients.sparkSession.read.schema(spellings.schema).parquet(f"{folder}/category_spellings")


# Reference SQL (DuckDB).


def _values_sql() -> str:
    source = {"admissions": "current_admissions", "patients": "patients"}
    return "\n    UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS stored_value FROM {source[table]}"
        for table, columns in CATEGORY_COLUMNS.items() for c in columns)


CATEGORY_SPELLINGS_SQL = with_clean_tables(f"""
, stored AS (
    {_values_sql()}
),
spelled AS (
    SELECT *, regexp_replace(stored_value, '^\\s+|\\s+$', '', 'g') AS spelling FROM stored WHERE stored_value IS NOT NULL
),
counted AS (SELECT table_name, column_name, spelling, count(*) AS n FROM spelled GROUP BY ALL),
canonical AS (
    SELECT table_name, column_name, lower(spelling) AS folded, first(spelling ORDER BY n DESC, spelling) AS canonical_value
    FROM counted GROUP BY ALL
)
SELECT s.table_name, s.column_name, s.stored_value, c.canonical_value, count(*) AS row_count
FROM spelled s JOIN canonical c
     ON s.table_name = c.table_name AND s.column_name = c.column_name AND lower(s.spelling) = c.folded
GROUP BY ALL
""")
