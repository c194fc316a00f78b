"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from tallyglass.__main__ import find_jobs
from tallyglass.operators.insights import top_findings
from tallyglass.operators.profiles import profile_documents
from tests.support import assert_matches_sql, load_job_sql

JOBS_WITH_SQL = {
    name: (job, sql) for name, job in find_jobs().items() if (sql := load_job_sql(job))
}
# The square root in Cramer's V amplifies rounding error near zero.
TOLERANCES = {"dimension_associations": 1e-6}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = JOBS_WITH_SQL[name]
    assert (
        assert_matches_sql(
            job(spark, data_dir), sql, data_dir, TOLERANCES.get(name, 1e-9)
        )
        > 0
    )


def test_top_findings_match_reference_sql_and_hypotheses_describe_slices(
    spark, data_dir
):
    findings_df = top_findings(spark, data_dir)
    assert (
        assert_matches_sql(
            findings_df.drop("hypothesis"),
            load_job_sql(top_findings, "top_slices"),
            data_dir,
        )
        == 10
    )
    for row in findings_df.collect():
        direction = "more" if row.rate > row.overall_rate else "less"
        assert all(
            word in row.hypothesis
            for word in (row.dimension, row.value or "null", direction)
        )
