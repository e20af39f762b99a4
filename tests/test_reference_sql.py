"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from rosterkit import jobs
from rosterkit.plans import planning_sql
from rosterkit.operators import closing_sql, edits_sql, history_sql, households_sql, messages_sql, pairs_sql, profile_sql, schedule_sql
from tests.conftest import assert_same_rows, data_dir, duck

MODULES = [closing_sql, schedule_sql, households_sql, history_sql, profile_sql, pairs_sql, edits_sql, messages_sql, planning_sql]


def reference_queries() -> dict[str, str]:
    out = {}
    for m in MODULES:
        for name, value in vars(m).items():
            if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower()):
                out[name[:-4].lower()] = value
    return out


REFERENCE = reference_queries()
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), REFERENCE[name])
