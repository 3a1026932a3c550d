"""Staged extracts fail on columns that their contract does not declare."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caremart import jobs


@pytest.mark.parametrize(("table", "stage"), [("table_locations", jobs.stg_locations), ("table_census", jobs.stg_census)])
def test_unknown_raw_column_fails(spark, sf001, table, stage):
    folder = tempfile.mkdtemp(prefix="contract-")
    raw = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    raw.limit(5).withColumn("surprise", F.lit(1)).write.parquet(os.path.join(folder, f"{table}.parquet"))
    with pytest.raises(ValueError, match="surprise"):
        stage(spark, folder)
