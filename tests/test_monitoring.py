"""Delivery reports against their SQL."""

import os

import pytest
from compare import assert_same

from rivulet.plans.listings import monitoring
from rivulet.plans.videos import landings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (monitoring.listings_late_arrivals, monitoring.LATE_ARRIVALS_SQL),
    (monitoring.listing_cohort_retention, monitoring.COHORT_RETENTION_SQL),
    (landings.trending_relanded_copies, landings.RELANDED_COPIES_SQL),
])
def test_reports_equal_their_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), sql, data_dir)
