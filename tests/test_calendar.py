"""Weekday arithmetic of the presence reports against day-by-day counting."""

from __future__ import annotations

import datetime as dt
import random

from caremart.plans.presence import last_weekdays, weekdays_between


def test_weekdays_between_matches_counting():
    rng = random.Random(2)
    for _ in range(300):
        start = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 1000))
        end = start + dt.timedelta(days=rng.randint(-3, 400))
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        assert weekdays_between(start, end) == sum(1 for d in days if d.weekday() < 5)


def test_last_weekdays():
    got = last_weekdays(dt.date(2025, 12, 31), 5)  # a Wednesday
    assert got == [dt.date(2025, 12, d) for d in (31, 30, 29, 26, 25)]
    assert last_weekdays(dt.date(2025, 12, 28), 1) == [dt.date(2025, 12, 26)]  # Sunday -> Friday
