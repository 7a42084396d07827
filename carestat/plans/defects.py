"""Reproducible defect injection, to test that the cleaning repairs what it should.

Every choice is made by a salted hash of the row key (see
``carestat.functions.columns.salted_hash``), so the same input gives the
same defects on every run and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat import domain
from carestat.functions.columns import HASH_RANGE, salted_hash
from carestat.operators.sampling import flag_smallest


def inject_duplicates(df: DataFrame, key: str, n: int = 15, salt: str = domain.DUPLICATE_SALT) -> DataFrame:
    """Every row, plus one exact copy of the n rows with the smallest hash of ``key``.

    ``n`` is a small count, so the selection is a distributed top-n
    (each task keeps its n best, then they are merged).
    """
    picked = (df.withColumn("_h", salted_hash(salt, F.col(key)))
              .orderBy(F.col("_h"), F.col(key)).limit(n).drop("_h"))
    return df.unionByName(picked)


def inject_nulls(df: DataFrame, key: str, column: str, fraction: float = 0.02, exact: bool = True,
                 salt: str = domain.NULL_BILL_SALT) -> DataFrame:
    """Blank ``column`` on a reproducible share of rows.

    Exact: the round(fraction * rows) rows (halves up) with the smallest
    hash, ties by key. Otherwise each row whose hash / 2^32 falls below the
    fraction. The exact count uses the bucketed rank of
    ``operators.sampling``, so no task ranks the whole table.
    """
    h = salted_hash(salt, F.col(key))
    if exact:
        k = F.floor(F.col("_class_rows") * F.lit(float(fraction)) + F.lit(0.5))
        flagged = flag_smallest(df, h, k, tiebreak=[key], flag="_blank", score_bits=32)
        chosen = F.col("_blank")
    else:
        flagged = df
        chosen = (h.cast("double") / F.lit(HASH_RANGE)) < F.lit(float(fraction))
    out = flagged.withColumn(column, F.when(chosen, F.lit(None).cast(df.schema[column].dataType))
                             .otherwise(F.col(column)))
    return out.select(*df.columns)


def inject_sentinel(df: DataFrame, key: str, column: str, value, n: int = 5,
                    salt: str = domain.BAD_AGE_SALT) -> DataFrame:
    """Set ``column`` to ``value`` on every row of the n keys with the smallest hash."""
    keys = (df.select(key).where(F.col(key).isNotNull()).distinct()
            .withColumn("_h", salted_hash(salt, F.col(key)))
            .orderBy(F.col("_h"), F.col(key)).limit(n)
            .select(key, F.lit(True).alias("_chosen")))
    # at most n keys: a proven bound
    joined = df.join(F.broadcast(keys), on=key, how="left")
    out = joined.withColumn(column, F.when(F.col("_chosen"), F.lit(value).cast(df.schema[column].dataType))
                            .otherwise(F.col(column)))
    return out.select(*df.columns)


# Reference SQL (DuckDB).

def _h_sql(salt: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


def _current_sql() -> str:
    from carestat.plans.cleaning import CLEAN_TABLES_SQL_CTES
    return CLEAN_TABLES_SQL_CTES


INJECT_DUPLICATES_SQL = f"""WITH {_current_sql()}
SELECT * FROM current_admissions
UNION ALL
(SELECT * FROM current_admissions ORDER BY {_h_sql('dup', 'admission_id')}, admission_id LIMIT 15)
"""

INJECT_NULLS_SQL = f"""WITH {_current_sql()},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY {_h_sql('null_bill', 'admission_id')}, admission_id) AS _r,
           count(*) OVER () AS _n
    FROM current_admissions
)
SELECT admission_id, patient_id, doctor_id, department_id, diagnosis, admission_type, admission_date,
       discharge_date, length_of_stay,
       CASE WHEN _r <= floor(_n * 0.02 + 0.5) THEN NULL ELSE billing_amount END AS billing_amount,
       insurance_type, discharge_status, readmitted_within_30_days, recorded_at
FROM ranked
"""

INJECT_SENTINEL_SQL = f"""WITH chosen AS (
    SELECT patient_id FROM (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL)
    ORDER BY {_h_sql('bad_age', 'patient_id')}, patient_id LIMIT 5
)
SELECT p.patient_id, p.name,
       CASE WHEN c.patient_id IS NOT NULL THEN -1 ELSE p.age END AS age,
       p.gender, p.blood_group, p.city, p.phone, p.registration_date
FROM patients p LEFT JOIN chosen c ON p.patient_id = c.patient_id
"""
