"""Fixed schemas of the raw and clean hospital tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _struct(
    ("department_id", LongType()),
    ("department_name", StringType()),
)

DOCTORS = _struct(
    ("doctor_id", LongType()),
    ("doctor_name", StringType()),
    ("department_id", LongType()),
    ("years_experience", IntegerType()),
    ("consultation_fee", IntegerType()),
)

PATIENTS = _struct(
    ("patient_id", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("blood_group", StringType()),
    ("city", StringType()),
    ("phone", StringType()),
    ("registration_date", DateType()),
)

ADMISSIONS = _struct(
    ("admission_id", LongType()),
    ("patient_id", LongType()),
    ("doctor_id", LongType()),
    ("department_id", LongType()),
    ("diagnosis", StringType()),
    ("admission_type", StringType()),
    ("admission_date", DateType()),
    ("discharge_date", DateType()),
    ("length_of_stay", IntegerType()),
    ("billing_amount", DoubleType()),
    ("insurance_type", StringType()),
    ("discharge_status", StringType()),
    ("readmitted_within_30_days", IntegerType()),
    ("recorded_at", TimestampType()),
)

SCORING_CASES = _struct(
    ("case_id", LongType()),
    ("age", IntegerType()),
    ("length_of_stay", IntegerType()),
    ("billing_amount", DoubleType()),
    ("department_name", StringType()),
    ("admission_month", IntegerType()),
    ("is_emergency", IntegerType()),
    ("gender", StringType()),
    ("insurance_type", StringType()),
    ("discharge_status", StringType()),
)

CLEAN_PATIENTS = _struct(
    ("patient_id", LongType()),
    ("name", StringType()),
    ("age", DoubleType()),
    ("gender", StringType()),
    ("blood_group", StringType()),
    ("city", StringType()),
    ("phone", StringType()),
    ("registration_date", DateType()),
    ("age_group", StringType()),
)

CLEAN_ADMISSIONS = StructType([f for f in ADMISSIONS.fields if f.name != "recorded_at"])

RAW_SCHEMAS = {
    "departments": DEPARTMENTS,
    "doctors": DOCTORS,
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "scoring_cases": SCORING_CASES,
}

ADMISSION_COLUMNS = [f.name for f in ADMISSIONS.fields]
CLEAN_ADMISSION_COLUMNS = [f.name for f in CLEAN_ADMISSIONS.fields]
PATIENT_COLUMNS = [f.name for f in PATIENTS.fields]
CLEAN_PATIENT_COLUMNS = [f.name for f in CLEAN_PATIENTS.fields]
