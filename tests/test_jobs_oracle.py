"""Every job whose result can be stated exactly, compared with its expected-result SQL in DuckDB."""

import pytest

from compare import compare
from query_catalog import BATCH


@pytest.mark.parametrize("name", sorted(BATCH))
def test_job_matches_expected_sql(spark, small, name):
    job, sql = BATCH[name]
    assert compare(job(spark, small), small, sql) == []
