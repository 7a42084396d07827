"""Small hand-checked tables covering the cleaning and reporting edge cases.

All rows here are made up for the test.
"""

import datetime as dt

import pytest

from carestat.plans import dashboard, reports
from carestat.plans.cleaning import CleanTables, clean_admissions, clean_patients
from carestat.schemas import ADMISSIONS, DEPARTMENTS, DOCTORS, PATIENTS
from carestat.sources.tables import RawTables

D = dt.date
REG = D(2020, 1, 1)


def _ts(day):
    return dt.datetime.combine(day, dt.time(12, 0))


@pytest.fixture(scope="module")
def raw(spark):
    patients = [
        (1, "Ann", 0, "Female", "A+", "Pune", "555-01", REG),
        (2, "Bo", 12, "Male", None, "Delhi", "555-02", REG),
        (3, "Cy", 20, "Other", "O-", "Delhi", None, REG),
        (4, "Di", 65, "Female", "B+", "Pune", "555-04", REG),
        (5, "Ed", 66, "Male", "AB+", "Jaipur", "555-05", REG),
        (6, "Flo", 121, "Female", "A-", "Pune", "555-06", REG),
        (2, "Bo", 12, "Male", None, "Delhi", "555-02", REG),
        (4, "Di", -1, "Female", "B+", "Pune", "555-04", REG),
        (7, "Cy", 20, "Other", "B-", "Delhi", "555-07", REG),
    ]
    doctors = [(1, "Dr. A", 1, 10, 500), (2, "Dr. B", 2, 20, 800), (3, "Dr. C", 3, 30, 300),
               (4, "Dr. D", 1, 5, 400)]
    departments = [(1, "Cardiology"), (2, "Neurology"), (3, "Orthopedics")]

    def adm(i, pid, doc, dept, a, d, bill, ins, label, typed_stay=9):
        return (i, pid, doc, dept, "Flu", "Elective", a, d, typed_stay, bill, ins, "Discharged", label, _ts(d))

    admissions = [
        adm(1, 1, 1, 1, D(2024, 1, 31), D(2024, 2, 2), 100.0, "Private", 0),
        adm(2, 2, 1, 1, D(2024, 2, 1), D(2024, 2, 1), 400.0, "None", 1),
        adm(3, 2, 1, 1, D(2024, 2, 29), D(2024, 2, 27), None, "None", 1),
        adm(4, 4, 2, 2, D(2024, 3, 1), D(2024, 3, 6), 1000.0, "Government", 0),
        adm(5, 7, 2, 2, D(2024, 3, 31), D(2024, 4, 3), 2000.0, "Corporate", None),
        adm(6, 5, 2, 3, D(2023, 12, 31), D(2024, 1, 4), None, "Private", 1),
        # an older version of admission 4 with another bill: the later one wins
        (4, 4, 2, 2, "Flu", "Elective", D(2024, 3, 1), D(2024, 3, 6), 5, 9.0, "Government", "Discharged", 0,
         _ts(D(2024, 3, 1))),
    ]
    return RawTables(departments=spark.createDataFrame(departments, DEPARTMENTS),
                     doctors=spark.createDataFrame(doctors, DOCTORS),
                     patients=spark.createDataFrame(patients, PATIENTS),
                     admissions=spark.createDataFrame(admissions, ADMISSIONS))


@pytest.fixture(scope="module")
def clean(raw):
    return CleanTables.from_raw(raw)


def test_patient_cleaning(raw):
    rows = sorted(clean_patients(raw.patients).collect(), key=lambda r: (r.patient_id, -(r.age or 0)))
    assert [r.patient_id for r in rows] == [1, 2, 3, 4, 4, 5, 6]
    by = {(r.patient_id, r.age): r for r in rows}
    assert by[(4, 42.5)].age_group == "Adult"  # the -1 became the median 42.5
    assert by[(2, 12.0)].blood_group == "Unknown" and by[(3, 20.0)].phone == "Unknown"
    assert [r.age_group for r in rows] == [None, "Child", "Young Adult", "Middle Age", "Adult", "Senior", None]


def test_admission_cleaning(raw):
    rows = {r.admission_id: r for r in clean_admissions(raw.admissions).collect()}
    assert [rows[i].billing_amount for i in range(1, 7)] == [100.0, 400.0, 250.0, 1000.0, 2000.0, None]
    assert [rows[i].length_of_stay for i in range(1, 7)] == [2, 0, 1, 5, 3, 4]
    assert rows[5].readmitted_within_30_days == 0


def test_overview_and_insurance(clean):
    o = reports.overview(clean).first()
    assert (o.total_patients, o.total_admissions, o.total_revenue, o.avg_bill_per_admission,
            o.avg_length_of_stay) == (5, 6, 3750.0, 750.0, 2.5)
    revenue = {r.insurance_type: r.total_revenue for r in reports.insurance_billing(clean).collect()}
    assert revenue == {"Corporate": 2000.0, "Government": 1000.0, "None": 650.0, "Private": 100.0}


def test_high_risk_and_workload(clean):
    assert [r.patient_id for r in reports.high_risk_patients(clean).collect()] == [2]
    assert [(r.doctor_name, r.patients_handled) for r in reports.doctor_workload(clean).collect()] == \
        [("Dr. C", 0), ("Dr. B", 3), ("Dr. A", 3), ("Dr. D", 0)]


def test_view_filters_and_panels(clean):
    view = dashboard.dashboard_view(clean)
    assert sorted(r.admission_id for r in view.collect()) == [1, 2, 3, 4, 4, 6]
    assert dashboard.kpis(view).first().total_revenue == 2750.0
    window = dashboard.dashboard_view(clean, start="2024-02-01", end="2024-02-29")
    assert sorted(r.admission_id for r in window.collect()) == [2, 3]
    split = {r.insurance_type: r["count"] for r in dashboard.insurance_split(view).collect()}
    assert split == {"Government": 2, "None": 2, "Private": 2}
    readmitters = dashboard.frequent_readmitters(
        dashboard.dashboard_view(clean, with_patients=False), clean.patients).collect()
    assert sorted((r.name, r.age) for r in readmitters) == [("Bo", 12.0), ("Di", 42.5), ("Di", 65.0)]


def test_stay_box_statistics(spark):
    from carestat.operators.quantiles import box_stats
    df = spark.createDataFrame([("a", x) for x in [1, 2, 3, 4, 100]] + [("b", 7)], "g string, x int")
    got = {r.g: r for r in box_stats(df, "x", ["g"]).collect()}
    a = got["a"]
    assert (a.n, a.min, a.q1, a.median, a.q3, a.max) == (5, 1, 2.0, 3.0, 4.0, 100)
    assert (a.whisker_low, a.whisker_high, a.outliers) == (1, 4, 1)
    assert (got["b"].q1, got["b"].median, got["b"].outliers) == (7.0, 7.0, 0)


def test_reference_validation_rules(spark):
    from carestat.plans.cleaning import validate_admission_refs
    departments = spark.createDataFrame([(1, "Cardiology"), (2, "Neurology")], DEPARTMENTS)
    doctors = spark.createDataFrame([(10, "Dr. A", 1, 5, 300), (11, "Dr. B", None, 5, 300)], DOCTORS)
    patients = spark.createDataFrame([(100, "Ann", 30, "Female", "A+", "Pune", "1", REG)], PATIENTS)

    def adm(i, pid, doc, dept, at=D(2024, 1, 1)):
        return (i, pid, doc, dept, "Flu", "Elective", at, at, 0, 1.0, "Private", "Discharged", 0, _ts(at))

    admissions = spark.createDataFrame([
        adm(1, 100, 10, 1),        # clean
        adm(2, 100, 10, 2),        # booked under another department than the doctor's
        adm(3, 999, 10, 1),        # no such patient
        adm(4, 100, 77, 1),        # no such doctor
        adm(5, 100, 10, None),     # no department
        adm(6, 100, 11, 3),        # unknown department; the doctor's department is unknown, no mismatch
        adm(7, 999, 77, 11),       # three rules at once
        adm(2, 100, 10, 1, D(2023, 12, 1)),  # an older version of 2: the current one decides
    ], ADMISSIONS)
    got = {r.admission_id: r.reasons for r in
           validate_admission_refs(admissions, patients, doctors, departments).collect()}
    assert got == {
        2: ["department_mismatch"],
        3: ["unknown_patient"],
        4: ["unknown_doctor"],
        5: ["unknown_department"],
        6: ["unknown_department"],
        7: ["unknown_department", "unknown_doctor", "unknown_patient"],
    }
