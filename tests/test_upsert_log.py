"""The upsert sink: newest row per key, idempotent replays, compaction."""

from __future__ import annotations

import os
import tempfile

from caremart.streaming.upsert_log import SNAPSHOTS, UpsertLog
from compare import spark_rows

SCHEMA = "k bigint, v string"


def test_newest_row_wins_with_replays_and_snapshots(spark):
    root = tempfile.mkdtemp(prefix="log-")
    log = UpsertLog(root, ["k"], compact_every=2)
    batches = [
        [(1, "a0"), (2, "b0")],
        [(1, "a1"), (None, "n1")],
        [(3, "c2")],
        [(2, "b3"), (None, "n3")],
        [(4, "d4")],
    ]
    for i, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, SCHEMA), i)
    log.write_batch(spark.createDataFrame(batches[3], SCHEMA), 3)  # a replayed batch changes nothing
    assert sorted(os.listdir(os.path.join(root, SNAPSHOTS))) == ["upto=2", "upto=4"]
    want = [(1, "a1"), (2, "b3"), (3, "c2"), (4, "d4"), (None, "n3")]
    assert spark_rows(log.current(spark, SCHEMA)) == spark_rows(spark.createDataFrame(want, SCHEMA))
