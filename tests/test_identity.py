"""Patient ids that stand for one person."""

import random

import pytest

from carestat.plans import identity
from carestat.plans.cleaning import current_admissions
from carestat.sources import store
from carestat.sources.tables import read_table
from tests.conftest import assert_same_rows

PATIENTS = "patient_id long, name string, age int, gender string, city string"


def union_find(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    parent = {r[0]: r[0] for r in rows}

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    for i, *person in rows:
        low, high = sorted((find(i), find(first.setdefault(tuple(person), i))))
        parent[high] = low
    masters = {i: find(i) for i in parent}
    return {i: (m, list(masters.values()).count(m)) for i, m in masters.items()}


def test_groups_match_union_find(spark):
    # made up for the test: chains over several rows per id, one very large group, nulls that equal nulls
    draw = random.Random(2)
    rows = [(draw.randint(100, 400), draw.choice(["Ana", "ana", "Ána"]), draw.choice([None, *range(60)]),
             draw.choice([None, "F"]), "X") for _ in range(500)]
    rows += [(i + d, f"link {i}", 5, None, None) for i in range(1000, 1040) for d in (0, 1)]
    rows += [(i, "same", None, None, None) for i in range(2000, 2600)] + [(3000, "null", 1, "F", None), (3001, None, 1, "F", "null")]
    patients = spark.createDataFrame(rows + rows[:50], PATIENTS).repartition(4)
    found = {r.patient_id: (r.master_patient_id, r.group_size) for r in identity.patient_identities(patients).collect()}
    assert found == union_find(rows)
    assert found[1040] == (1000, 41) and found[2599] == (2000, 600)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stored_identities_and_admissions(spark, request, data, tmp_path):
    folder, out = request.getfixturevalue(data), str(tmp_path / "identities")
    patients, admissions = read_table(spark, folder, "patients"), read_table(spark, folder, "admissions")
    found = identity.resolve_patient_identities(patients, admissions, out)
    assert_same_rows(found, identity.PATIENT_IDENTITIES_SQL, folder)
    master = {r.patient_id: r.master_patient_id for r in found.collect()}
    stored = spark.read.parquet(f"{store.current_folder(spark, out)}/admissions")
    assert stored.columns == admissions.columns
    expected = {r.admission_id: master.get(r.patient_id, r.patient_id) for r in current_admissions(admissions).collect()}
    assert {r.admission_id: r.patient_id for r in stored.collect()} == expected
    assert stored.count() == len(expected)
