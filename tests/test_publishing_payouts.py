"""Reports published from a loaded warehouse, and the payout ledger."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from starmart.plans.report_jobs import publish_reports_from_warehouse


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_totals_agree(spark, data_root, folder):
    got = publish_reports_from_warehouse(spark, f"{data_root}/{folder}").collect()
    assert len(got) == 4 and len({(r.periods, r.orders, r.money) for r in got}) == 1 and got[0].orders > 0
