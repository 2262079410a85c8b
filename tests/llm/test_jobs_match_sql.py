"""Test corpus jobs against their reference SQL on the sample tables."""

import pytest

from changeloom.llm import jobs, jobs_sql
from tests.support.results import assert_same_rows, collect_rows, query_rows

SQL_BY_JOB = {
    jobs.shard_documents: jobs_sql.SHARD_MANIFEST,
    jobs.join_similar_documents: jobs_sql.SIMILARITY_CLASSES,
    jobs.archive_pages: jobs_sql.ARCHIVE_INDEX,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        collect_rows(job(spark, data_dir)), query_rows(data_dir, SQL_BY_JOB[job])
    )
