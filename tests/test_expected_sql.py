"""Every job with expected-result SQL returns exactly the SQL's rows (as a multiset).

Run over the smallest tables and over the odd tables (NULLs, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from sql_check import compare
from viewsight.plans import feed, history, raw_log, stored_daily, subscribers

MODULES = (raw_log, stored_daily, history, feed, subscribers)


def _cases():
    cases = []
    for mod in MODULES:
        for name in dir(mod):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = name[: -len("_SQL")].lower()
            fn = getattr(mod, job, None)
            if callable(fn):
                cases.append(pytest.param(mod, job, id=f"{mod.__name__.rsplit('.', 1)[-1]}.{job}"))
    return cases


CASES = _cases()


def test_cases_found():
    assert len(CASES) >= 60


@pytest.mark.parametrize("mod,job", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_expected_sql(spark, request, which, mod, job):
    base = request.getfixturevalue(which)
    sql = getattr(mod, job.upper() + "_SQL")
    problems = compare(getattr(mod, job)(spark, base), base, sql)
    assert not problems, problems
