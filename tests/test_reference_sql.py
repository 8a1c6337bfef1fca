"""Batch jobs against their reference SQL at sf0.01 and on the odd tables."""

import pytest

from clicktally.plans import log_jobs, quality_jobs, store_jobs, topic_jobs
from clicktally.plans.reference_sql import reference_sql, reference_sql_names

from tests.conftest import assert_same_rows, data_dir, duck_for

JOB_MODULES = (log_jobs, topic_jobs, store_jobs, quality_jobs)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duck_for(folder).sql(reference_sql(name)).df()
    actual = job(name)(spark, folder)
    assert_same_rows(actual, expected, columns=actual.columns)
