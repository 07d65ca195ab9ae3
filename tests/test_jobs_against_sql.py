"""Compare every job that has a SQL equivalent with the result from DuckDB."""

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from tests.comparing import assert_same_rows, run_sql

MODULES = [
    "plans.loading",
    "plans.exploration",
    "plans.splitting",
    "plans.features",
    "plans.evaluation",
    "plans.scoring",
    "streaming.loading",
    "streaming.scoring",
    "streaming.monitoring",
]


def discover_jobs_with_sql():
    for module in MODULES:
        statements = vars(import_module(f"plumbline.{module}_sql"))
        for name, job in getmembers(import_module(f"plumbline.{module}"), isfunction):
            if job.__module__.endswith(module) and name.upper() in statements:
                yield pytest.param(job, statements[name.upper()], id=name)


@pytest.mark.parametrize(("job", "statement"), list(discover_jobs_with_sql()))
def test_job_matches_reference_sql(spark, rough_dir, job, statement):
    expected = run_sql(statement, rough_dir)
    assert expected.num_rows
    assert_same_rows(job(spark, rough_dir), expected)
