"""Every job with reference SQL returns exactly what the SQL returns."""

import pytest

from trafficlake.plans import jobs
from trafficlake.plans import reference_sql
from tests.conftest import data_dir
from tests.oracle import compare

NAMES = sorted(n[:-4].lower() for n in dir(reference_sql) if n.endswith("_SQL"))
SLOW = {"initial_load"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder, scratch):
    if name in SLOW and folder != "sf0.001":
        pytest.skip("covered on the smallest folder")
    path = f"{data_dir()}/{folder}"
    job = getattr(jobs, name)
    df = job(spark, path, scratch + "/store") if name in SLOW else job(spark, path)
    ok, message = compare(df, path, getattr(reference_sql, name.upper() + "_SQL"))
    assert ok, message
