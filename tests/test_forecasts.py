"""Order forecasts: against a weighted line fitted by numpy, and against repeating the last month."""

from __future__ import annotations

import collections
import datetime as dt
import os

import numpy as np
import pytest

from starmart.operators.forecasts import HALF_LIFE, SLOPE_ORDERS, category_order_forecast
from starmart.plans.report_jobs import order_lines

START = dt.date(2024, 10, 1)
SCHEMA = "product_type string, order_created_date date"


def days(month: int) -> int:
    """Days of the month that many months after START."""
    first, after = (dt.date(2024 + (9 + m) // 12, (9 + m) % 12 + 1, 1) for m in (month, month + 1))
    return (after - first).days


def test_lines_match_numpy(spark):
    orders = [("Toys", dt.date(2024, m, d)) for m in range(3, 10) for d in range(1, 2 + 3 * m)]
    orders += [(" toys\t", dt.date(2024, 9, 30)), ("art", dt.date(2023, 12, 5)), ("art", dt.date(2024, 8, 5))]
    ignored = [(None, dt.date(2024, 9, 1)), ("toys", None), ("toys", START), ("new", dt.date(2024, 11, 1))]
    got = {(r[0], r[1]): r[2] for r in category_order_forecast(spark.createDataFrame(orders + ignored, SCHEMA), START).collect()}

    t = np.arange(-10, 0)
    rates = collections.defaultdict(lambda: np.zeros(10))
    for name, day in orders:
        month = (day.year - 2024) * 12 + day.month - 10
        rates[name.strip().lower()][month] += 1 / days(month)
    weights = np.sqrt(0.5 ** (-t / HALF_LIFE))
    everything = sum(rates.values())
    level = {name: (rate * weights**2).sum() for name, rate in rates.items()}
    expected = {}
    for name, rate in rates.items():
        n = sum(o[0].strip().lower() == name for o in orders)
        own = n / (n + SLOPE_ORDERS)
        mixed = own * rate + (1 - own) * everything * level[name] / sum(level.values())
        line = np.polyfit(t, mixed, 1, w=weights)
        for ahead in range(3):
            expected[name, f"2024-{10 + ahead}"] = max(0.0, np.polyval(line, ahead) * days(ahead))
    assert got == pytest.approx(expected)


def test_few_months_and_no_orders(spark):
    one = spark.createDataFrame([("a", dt.date(2024, 9, 3))] * 3, SCHEMA)
    assert [r[2] for r in category_order_forecast(one, START, 2).orderBy("report_period").collect()] == pytest.approx([3.1, 3.0])
    assert category_order_forecast(one.limit(0), START).collect() == []
    # Orders that dried up long ago would be expected below zero.
    old = [("a", dt.date(2022, 1, 3))] * 900 + [("b", dt.date(2024, 9, 3))]
    assert all(r[2] >= 0 for r in category_order_forecast(spark.createDataFrame(old, SCHEMA), START).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_better_than_repeating_the_last_month(spark, data_root, folder):
    lines = order_lines(spark, os.path.join(data_root, folder)).cache()
    actual = collections.Counter((r[0].strip().lower(), r[1]) for r in lines.where("product_type IS NOT NULL").select("product_type", "report_period").collect())
    forecast = category_order_forecast(lines, START).collect()
    assert {r.category for r in forecast} == {name for name, month in actual if month < "2024-10"}
    assert len(forecast) == 3 * len({r.category for r in forecast})
    error = sum(abs(r.predicted_orders - actual[r.category, r.report_period]) for r in forecast)
    assert error < sum(abs(actual[r.category, "2024-09"] - actual[r.category, r.report_period]) for r in forecast)
    lines.unpersist()
