"""Tests that approximate queries stay within their documented error bounds."""

import bisect

from cradlewatch.plans.surveillance.queries import approx_vital_percentiles
from tests.comparing import query_views

EXACT_CHILD_COUNTS_SQL = """
SELECT
    period,
    count(*) AS visits,
    count(DISTINCT babyid) AS children,
    count(DISTINCT babyid) FILTER (immunizationsdone IS DISTINCT FROM 'Yes') AS children_behind
FROM (
    SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM visits
)
WHERE date IS NOT NULL
GROUP BY period
"""

SORTED_VITALS_SQL = """
SELECT
    if(agedays <= 30, 'first_month', if(agedays <= 365, 'first_year', 'older')) AS age_band,
    vital,
    list(reading ORDER BY reading) AS readings
FROM visits
UNPIVOT (reading FOR vital IN (temperature, heartratebpm, respiratoryratebpm, oxygensaturation))
GROUP BY ALL
"""


def test_approx_vital_percentiles_are_observed_values_within_rank_tolerance(
    spark, medium_dir
):
    groups = query_views(medium_dir, SORTED_VITALS_SQL)
    readings_by_group = {
        (group["age_band"], group["vital"]): group["readings"] for group in groups
    }
    estimates = approx_vital_percentiles(spark, medium_dir).collect()
    assert len(estimates) == 7 * len(readings_by_group)
    for row in estimates:
        readings = readings_by_group[row.age_band, row.vital]
        min_rank = bisect.bisect_left(readings, row.estimate) + 1
        max_rank = bisect.bisect_right(readings, row.estimate)
        tolerance = 0.002 * row.n + 1
        assert row.n == len(readings) and min_rank <= max_rank
        assert min_rank - tolerance <= row.n * row.pct / 100 <= max_rank + tolerance
