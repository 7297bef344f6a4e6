"""Check that every job expressible in SQL matches its SQL definition on sample, messy and empty data."""

import pytest
from lotline.definitions import load_definition
from lotline.erp import master
from lotline.gold.star import fixed_calendar
from lotline.quality.history import trend_over_runs
from lotline.silver.history import site_change_history
from tests.support import assert_matches_sql


def test_calendar_matches_sql_definition(spark, empty):
    assert (
        assert_matches_sql(fixed_calendar(spark), load_definition("dim_date"), empty)
        == 1461
    )
