"""Every job that has check SQL returns exactly what the SQL states, on clean and odd data."""

import pytest

from trailkit.plans import camera, check_sql, check_sql_names, gnss
from tests.compare import assert_same, duck

JOBS = {**{n: getattr(gnss, n) for n in dir(gnss) if not n.startswith("_")},
        **{n: getattr(camera, n) for n in dir(camera) if not n.startswith("_")}}


@pytest.mark.parametrize("name", check_sql_names())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_check_sql(spark, request, name, which):
    source_dir = request.getfixturevalue(which)
    df = JOBS[name](spark, source_dir)
    assert_same(df, duck(source_dir), check_sql(name))
