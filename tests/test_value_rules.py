"""Worked examples for values that are easy to get almost right."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.time import parse_order_time
from tillroll.operators.merchandising import city_revenue_mix


def test_order_time_ends_with_the_text(spark):
    rows = spark.createDataFrame([("2024-03-05",), ("2024-03-05\n",), ("2024-03-05 10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_order_time(F.col("t"))).collect()] == [False, True, True]


def test_city_mix_keeps_buyers_without_a_master_row(spark):
    net = spark.createDataFrame([(1, 10, Decimal(100)), (1, 11, Decimal(50)), (2, 12, Decimal(30)), (3, 13, Decimal(20))],
                                "customer_id long, order_id long, line_amount decimal(12,2)")
    master = spark.createDataFrame([(1, "A"), (1, "B"), (2, None)], "customer_id long, city string")
    found = {r.city: (r.buyers, r.orders, r.revenue, r.revenue_share) for r in city_revenue_mix(net, master).collect()}
    assert found == {"B": (1, 2, 150.0, 0.75), None: (2, 2, 50.0, 0.25)}
