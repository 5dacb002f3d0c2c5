"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shoplake import jobs
from shoplake.operators import ( order_items, orders, serving,
                                )

from .compare import rows_differ
ORDERED = {"daily_revenue_trend"}


def test_daily_revenue_trend_is_ascending(spark, sf_dir):
    problem = rows_differ(jobs.daily_revenue_trend(spark, sf_dir), sf_dir, serving.DAILY_REVENUE_TREND_SQL,
                          ordered=True)
    assert problem is None, problem
