"""Test jobs with exact results against reference SQL, on sample data plus duplicates and nulls."""

import duckdb
import pytest

from forumlake.llm import jobs, jobs_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    jobs.warc_round_trip: jobs_sql.ARCHIVED_PAGES,
    jobs.nearest_embeddings: jobs_sql.HIGHEST_INNER_PRODUCTS,
    jobs.duplicate_documents: jobs_sql.SHINGLE_COMPONENTS,
    jobs.duplicate_embeddings: jobs_sql.COSINE_COMPONENTS,
}


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    tables = [("documents", "doc_id", "text"), ("pages", "page_id", "html")]
    for table, key, content in [*tables, ("embeddings", "vec_id", "embedding")]:
        duckdb.execute(f"""COPY (
                WITH given AS (FROM '{sample_dir}/{table}.parquet')
                FROM given UNION ALL
                SELECT * REPLACE (
                    {key} + 100000 AS {key}, if({key} % 3 > 0, {content}, NULL) AS {content})
                FROM given WHERE {key} % 10 = 0
            ) TO '{output_dir}/{table}.parquet'""")
    return str(output_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL[job], data_dir)
