"""Compare each job whose result can be expressed in SQL with its reference query."""

import pytest

from sitecat.errors import MissingInputError
from sitecat.plans import (
    catalog,
    coordinates,
    geocoding,
    publishing,
    sites,
)

SITE_DEPENDENT_JOBS = (
    sites.clean_sites,
    coordinates.audit_coordinates,
    geocoding.combine_corrections,
    geocoding.repair_site_positions,
    publishing.publish_site_tables,
)


@pytest.mark.parametrize("job", SITE_DEPENDENT_JOBS, ids=lambda job: job.__name__)
def test_job_raises_when_sites_are_missing(spark, job, nothing):
    with pytest.raises(MissingInputError):
        job(spark, nothing)
