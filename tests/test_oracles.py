"""Every query that has reference SQL returns the same bag of rows as that SQL
in DuckDB, on the regular extract and on the extract with odd rows (NULLs,
replayed rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from caremart import jobs
from caremart.streaming import jobs as stream_jobs
from caremart.oracles import oracle_queries
from compare import diff

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} folder")
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    df = job(spark, base)
    assert diff(df, base, ORACLES[name]) is None
