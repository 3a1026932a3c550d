"""The discharge-outcome model on made-up episodes whose program decides the outcome."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caremart.plans import models

START = dt.date(2024, 1, 1)


def _tables(spark):
    admissions, census = [], []
    for k in range(400):
        risky, is_open = k % 2 == 0, k % 8 < 2
        outcome = None if is_open else "AMA" if risky else "Completed"
        admissions.append((k, k, f"m{k}", "Detox" if risky else "Day care", None if is_open else START + dt.timedelta(days=40), outcome, 1))
        census += [(k, START + dt.timedelta(days=d), "P", 40, "F", "x", "y", 1, 1, 7, 10.0) for d in range(0, 40 if k % 3 else 10, 3)]
    return (
        spark.createDataFrame(admissions, "id long, episode_id long, mrn string, program string, datedischarge date, dctype string, location_id long"),
        spark.createDataFrame(census, "episode_id long, datedoc date, payor string, age int, gender string, pgmname string, payortype string, "
                              "sessionsind int, sessionsgroup int, staff_id long, rate double"),
        spark.createDataFrame([(1, "Main")], "id long, name string"),
    )


def test_planted_signal_is_found(spark):
    scores = models.discharge_outcome_scores(*_tables(spark)).collect()
    assert {r.episode_id for r in scores} == {k for k in range(400) if k % 8 < 2}
    assert all(r.predicted_unplanned == (r.episode_id % 2 == 0) for r in scores)
    assert scores[0].holdout_auc > 0.9


def test_features_cover_the_first_week_only(spark):
    features = models.episode_features(*_tables(spark))
    assert features.agg(F.min("census_days"), F.max("census_days")).first()[:] == (3.0, 3.0)  # days 0, 3 and 6
