"""Hand-worked staff cases: current users, assignment versions, primary
facility, valid staff and orphans."""

from __future__ import annotations

from caremart.plans import staff
from rawdata import stafflocations, users

# Staff names and facilities below are made up for the tests.
USERS = [
    (1, "Mary-Jo O'Neil", "yes", "2024-01-02 09:00:00"),
    (1, "M. O'Neil", "yes", "2024-01-01 09:00:00"),
    (1, "Aaa", "yes", "junk"),
    (2, "Zed", "on", "2024-01-01 09:00:00"),
    (2, "Abe", "off", "2024-01-01 09:00:00"),
    (2, None, "on", "2024-01-01 09:00:00"),
    (3, "Cal", "1", None),
    (4, "Dee", "1", "2024-01-01 09:00:00"),
    (5, "Eve", "1", "2024-01-01 09:00:00"),
]
ASSIGN = [
    (1, 1, 10, "North", 1, 1, "2024-01-01", "2024-01-01"),
    (2, 1, 20, "South", 0, 1, "2024-02-01", "2024-02-01"),
    (3, 2, 10, "North", 0, 1, "2024-01-01", "2024-01-01"),
    (4, 2, 20, " South ", None, 1, "2024-02-01", "2024-02-01"),
    (5, 3, 10, "North", 1, 1, "2024-01-01", "2024-01-01"),
    (6, 3, 10, "North", 1, 0, "2024-01-01", "2024-01-02"),
    (7, 4, None, "Remote", 1, 1, "2024-01-01", "2024-01-01"),
    (8, 9, 10, "North", 1, 1, "2024-01-01", "2024-01-01"),
]


def _build(spark):
    return staff.staff_inputs(users(spark, USERS), stafflocations(spark, ASSIGN))


def test_users_current(spark):
    current, _, _ = _build(spark)
    got = {r["user_id"]: r["name"] for r in current.collect()}
    assert got == {1: "Mary-Jo O'Neil", 2: "Abe", 3: "Cal", 4: "Dee", 5: "Eve"}


def test_dedup_and_primary(spark):
    _, dedup, primary = _build(spark)
    assert dedup.count() == 7  # row 5 loses to row 6 on datedoc
    got = {r["staff_id"]: r["primary_facility_id"] for r in primary.collect()}
    assert got == {1: 10, 2: 20, 4: None, 9: 10}  # staff 3's only version is inactive
    names = {r["staff_id"]: r["primary_facility"] for r in primary.collect()}
    assert names[2] == "South"


def test_valid_and_orphans(spark):
    current, _, primary = _build(spark)
    valid = {r["staff_id"]: r for r in staff.staff_valid(primary, current).collect()}
    assert set(valid) == {1, 2}
    assert valid[1]["name_norm"] == "maryjo oneil"
    assert valid[2]["is_active"] is False  # the user's flag is kept, not filtered
    assert [r["staff_id"] for r in staff.staff_facilities_orphans(primary, current).collect()] == [9]


def test_primary_splits_into_valid_orphans_and_null_facility(spark):
    current, _, primary = _build(spark)
    n_valid = staff.staff_valid(primary, current).count()
    n_orphan = staff.staff_facilities_orphans(primary, current).count()
    ids = {r["user_id"] for r in current.collect()}
    n_null = len([r for r in primary.collect() if r["primary_facility_id"] is None and r["staff_id"] in ids])
    assert n_valid + n_orphan + n_null == primary.count()
