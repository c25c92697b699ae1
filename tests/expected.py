"""Expected schemas and rows for jobs with exact results."""

import sys
import tomllib
from pathlib import Path

from tests.brute_force import jobs as brute_force
from tests.brute_force.tables import Tables
from tests.compare import run_sql
from threadlake.__main__ import discover_jobs

JOBS = discover_jobs()
_RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


def get_expected_columns(job_name):
    """Return the name and type of each column in a job's expected output schema."""
    return [
        tuple(column.split())
        for column in " ".join(_RESULT_COLUMNS[job_name].split()).split(", ")
    ]


def compute_expected_rows(job_name, data_dir):
    """Run the reference SQL in the job's module, falling back to its brute-force implementation."""
    if sql := getattr(
        sys.modules[JOBS[job_name].__module__], f"{job_name.upper()}_SQL", None
    ):
        return run_sql(data_dir, sql)
    return list(getattr(brute_force, job_name)(Tables(data_dir)))
