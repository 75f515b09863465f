"""Every report with reference SQL returns exactly what the SQL returns, on two data sets.

``sf0.01`` is a regular sample; ``odd`` holds NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from hirelens import jobs
from hirelens.plans.sql import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SQL = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, SQL[name])
