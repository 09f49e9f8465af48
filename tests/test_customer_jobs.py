"""Journeys, reminders, intake, profiles, migration and propensity on small made-up tables with worked answers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import event, line, order, write_shop
from tillroll.functions.running import with_running
from tillroll.operators import propensity as R
from tillroll.plans import appends, demand, intake, journeys, profiles, propensity


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_journey_window_includes_both_ends(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_orders=[
        order(1, "2024-03-08 10:00:00"), order(2, "2024-03-10 10:00:00"), order(3, "2024-03-10 10:00:00", channel="app"),
        order(4, "2024-03-10 10:00:00", customer_id=9)],
        order_lines=[line(k, k) for k in range(1, 5)], web_logs=[
        event(1, "2024-03-01 10:00:00", session_id=5), event(2, "2024-03-01 09:59:59", session_id=4),
        event(3, "2024-03-08 10:00:00", session_id=6, event_type="cart"), event(3, "2024-03-08 10:00:00", session_id=6, event_type="cart"),
        event(4, "2024-03-08 10:00:00", session_id=7, event_type="search"), event(5, "2024-03-08 10:00:01", session_id=5)])
    found = {r.order_id: tuple(r)[4:] for r in journeys.order_journeys(spark, data).collect()}
    assert found == {
        1: (3, 1, 1, at("2024-03-01 10:00:00"), at("2024-03-08 10:00:00"), 7),
        2: (3, 1, 1, at("2024-03-08 10:00:00"), at("2024-03-08 10:00:01"), 5),
        4: (0, 0, 0, None, None, None)}


def test_long_sessions_count_once_per_order(spark, scratch_dir):
    """Sessions with pauses of under, exactly and over a week, and a clock that was reset."""
    rng = random.Random(3)
    events, orders = [], []
    for k in range(400):
        when = rng.choice([at("2024-01-05"), at("2024-01-12"), at("1970-01-01")]) + dt.timedelta(hours=12 * rng.randint(0, 60))
        events.append(event(k, str(when), session_id=rng.randint(1, 6), customer_id=rng.choice([1, 1, 2])))
    for k in range(60):
        orders.append(order(k, str(at("2024-01-02") + dt.timedelta(hours=12 * k)), customer_id=1 + k % 2))
    data = write_shop(spark, scratch_dir, shop_orders=orders, order_lines=[line(k, k) for k in range(60)], web_logs=events)
    for row in journeys.order_journeys(spark, data).collect():
        seen = [x for x in events if x["customer_id"] == row.customer_id
                and row.order_datetime - dt.timedelta(days=7) <= x["event_time"] <= row.order_datetime]
        assert row.visits == len({x["session_id"] for x in seen}), row
        assert row.first_touch == min((x["event_time"] for x in seen), default=None)


def test_running_values_across_tasks(spark):
    rng = random.Random(1)
    rows = [(k, rng.choice([None, rng.randint(-5, 5)])) for k in range(200)]
    table = spark.createDataFrame(rows, "k long, v long").repartition(5)
    got = with_running(table, ["k"], {"total": F.col("v")}, {"last": F.col("v")}, {"next": F.col("v")}).orderBy("k").collect()
    known = [(k, v) for k, v in rows if v is not None]
    for r in got:
        assert r.total == sum(v for k, v in known if k <= r.k)
        assert r["last"] == next((v for k, v in reversed(known) if k <= r.k), None)
        assert r["next"] == next((v for k, v in known if k >= r.k), None)


def test_session_lengths(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_orders=[order(1, channel="app"), order(2, "2024-03-01 09:00:00", channel="store")],
                      order_lines=[line(1, 1), line(2, 2)], web_logs=[
        event(1, "2024-03-01 10:00:00", session_id=1, customer_id=None), event(2, "2024-03-01 10:04:00", session_id=1),
        event(2, "2024-03-01 10:04:00", session_id=1), event(3, "1970-01-01 00:00:00", session_id=1),
        event(4, "2024-03-02 10:00:00", session_id=2), event(5, "1970-01-01 00:00:00", session_id=3, customer_id=None)])
    found = {r.channel: tuple(r)[1:] for r in journeys.session_duration_profile(spark, data).collect()}
    assert found == {"store": (2, 2.0, 2.0, 2.0, pytest.approx(3.6)), None: (1, 1.0, None, None, None)}


def test_reminders_stop_at_a_purchase_within_a_day(spark, scratch_dir):
    carts = [event(k, "2024-03-01 10:00:00", customer_id=k, event_type="cart") for k in range(1, 7)]
    data = write_shop(spark, scratch_dir, shop_orders=[
        order(1, "2024-03-01 10:00:00", customer_id=1), order(2, "2024-03-02 10:00:00", customer_id=2),
        order(3, "2024-03-02 10:00:01", customer_id=3), order(4, "2024-03-01 12:00:00", customer_id=4),
        order(5, "2024-03-01 12:00:00", customer_id=5, status="canceled"), order(6, "2024-03-01 12:00:00", customer_id=6, channel="store")],
        order_lines=[line(k, k, product_id=101 if k == 4 else 100) for k in range(1, 7)],
        web_logs=[*carts, event(9, "2024-03-01 11:00:00", customer_id=6, event_type="cart"),
                  event(10, "2024-03-05 10:00:00", customer_id=2, event_type="purchase")])
    found = journeys.cart_reminders(spark, data).collect()
    assert sorted((r.customer_id, r.remind_at) for r in found) == [(k, at("2024-03-02 10:00:00")) for k in (3, 4, 5)]


def test_accepted_and_quarantined_rows_are_the_distinct_rows(spark, data_root, scratch_dir):
    data = f"{data_root}/odd"
    counts = intake.raw_intake_job(spark, data, scratch_dir).collect()
    assert len(counts) == 13
    for table in intake.I.PROBLEMS:
        raw = spark.read.parquet(f"{data}/{table}.parquet")
        parts = {x: spark.read.parquet(f"{scratch_dir}/{table}/outcome={x}") for x in ("accepted", "quarantine")}
        both = parts["accepted"].unionByName(parts["quarantine"])
        assert both.select(raw.columns).exceptAll(raw.distinct()).isEmpty() and both.count() == raw.distinct().count()
        assert parts["accepted"].where("size(problems) > 0").isEmpty() and parts["quarantine"].where("size(problems) = 0").isEmpty()


def test_a_row_can_have_several_problems(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_products=[{"product_id": 100}, {"product_id": 100}],
                      order_lines=[line(1, 77, product_id=5, unit_price=None)] * 3)
    found = {(r.table_name, r.problem): r.affected_rows for r in intake.raw_intake_job(spark, data).collect()}
    assert {key: n for key, n in found.items() if n} == {
        ("shop_products", "copy"): 1, ("order_lines", "copy"): 2, ("order_lines", "no_order"): 1,
        ("order_lines", "no_product"): 1, ("order_lines", "no_price"): 1}


def test_activity_log_keeps_every_row(spark, data_root, scratch_dir):
    found = appends.customer_activity_log(spark, f"{data_root}/odd", scratch_dir)
    raw = [spark.read.parquet(f"{data_root}/odd/{x}.parquet").distinct().count() for x in ("shop_orders", "web_logs")]
    common = spark.read.parquet(f"{scratch_dir}/common_activity")
    assert found.count() == common.count() == sum(raw)
    assert common.columns == ["source", "customer_id", "activity_time"]


def test_profiles_hold_customers_of_every_source(spark, scratch_dir):
    data = write_shop(
        spark, scratch_dir, shop_customers=[
            {"customer_id": 1, "gender": "M", "city": "A", "email": " X@Y.KR "}, {"customer_id": 1, "gender": "M", "city": "B", "email": None}],
        shop_products=[{"product_id": 100}], shop_orders=[order(k, customer_id=2, channel="web" if k == 1 else "app") for k in (1, 2)],
        order_lines=[line(1, 1, quantity=2), line(2, 1, product_id=7), line(3, 2)], web_logs=[event(1, "2024-06-02 10:00:00", customer_id=3)])
    found = {r.customer_id: r for r in profiles.customer_profile_job(spark, data).collect()}
    assert sorted(found) == [1, 2, 3]
    assert tuple(found[1])[1:8] == (True, "남", 34, "B", "x@y.kr", 0, 0) and found[1].segment == "no_purchase"
    assert (found[2].orders, found[2].revenue, found[2].main_channel, found[2].main_category) == (2, 4000, "app", "books")
    assert (found[2].in_master, found[2].segment, found[2].visits) == (False, None, 0)
    assert (found[3].visits, found[3].risk_score, found[3].orders) == (1, None, 0)


def test_migration_shares_add_up(spark, data_root):
    cells = profiles.segment_migration_job(spark, f"{data_root}/sf0.001").collect()
    shares = {}
    for cell in cells:
        shares[cell.segment_before] = shares.get(cell.segment_before, 0) + cell.share
    people = spark.read.parquet(f"{data_root}/sf0.001/shop_customers.parquet").select("customer_id").distinct().count()
    assert all(x == pytest.approx(1) for x in shares.values()) and sum(x.customers for x in cells) == people


def minimum(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The same coefficients by plain gradient steps of a NumPy fit."""
    design, b = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(60_000):
        slope = design.T @ (n * (1 / (1 + np.exp(-design @ b)) - y)) / n.sum() + 0.01 * b * (np.arange(len(b)) > 0)
        b -= slope
    return b


def test_propensity_equals_numpy_fit(spark, data_root, scratch_dir):
    scored = propensity.repurchase_propensity_job(spark, f"{data_root}/sf0.001", output_dir=scratch_dir)
    seen = spark.read.parquet(f"{scratch_dir}/outcomes").toPandas()
    n, raw = seen["customers"].to_numpy(float), np.log1p(seen[R.INPUTS].to_numpy(float))
    mean = (raw * n[:, None]).sum(axis=0) / n.sum()
    deviation = np.sqrt(((raw - mean) ** 2 * n[:, None]).sum(axis=0) / n.sum())
    want = minimum((raw - mean) / deviation, seen["bought"].to_numpy(float), n)
    model = spark.read.parquet(f"{scratch_dir}/model").toPandas().set_index("term")
    assert model.loc[["intercept", *R.INPUTS], "coefficient"].to_numpy() == pytest.approx(want, abs=1e-8)
    now = scored.toPandas()
    z = want[0] + ((np.log1p(now[R.INPUTS].to_numpy(float)) - mean) / deviation) @ want[1:]
    assert now["probability"].to_numpy() == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-8)


def test_propensity_without_variation(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_orders=[order(1, "2024-05-01"), order(2, "2024-06-30 12:00:00")],
                      order_lines=[line(1, 1), line(2, 2)], web_logs=[event(1, "2024-06-30 23:59:59"), event(2, "2024-07-01 00:00:00", session_id=2)])
    assert [tuple(r) for r in propensity.repurchase_propensity_job(spark, data).collect()] == [(1, 0, 2, 1, None)]
    counted = spark.createDataFrame([(3, 1, 0, 1, 6), (3, 1, 0, 0, 2)], "recency int, frequency long, visits long, bought int, customers long")
    model = {r.term: r for r in R.fit_propensity(counted).collect()}
    assert model["intercept"].coefficient == pytest.approx(np.log(3)) and model["recency"].deviation == 0


def test_sessions_name_their_visitor(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, web_logs=[
        event(1, "2024-03-01 10:00:00", session_id=1, customer_id=None), event(2, "1970-01-01 00:00:00", session_id=1, customer_id=5),
        event(3, "2024-03-01 10:00:00", session_id=2, customer_id=None), event(4, "2024-03-01 10:00:00", session_id=2, customer_id=5),
        event(5, "2024-03-01 10:00:00", session_id=2, customer_id=6), event(6, "2024-03-01 10:00:00", session_id=3, customer_id=None),
        event(6, "2024-03-01 10:00:00", session_id=3, customer_id=None)])
    found = journeys.visitor_identity_job(spark, data).collect()
    assert sorted((r.log_id, r.customer_id, r.recovered) for r in found) == [
        (1, 5, True), (2, 5, False), (3, None, False), (4, 5, False), (5, 6, False), (6, None, False)]


def test_view_counts_for_orders_within_a_week(spark, scratch_dir):
    orders = {1: "2024-03-08 10:00:00", 2: "2024-03-08 10:00:01", 3: "2024-03-01 09:59:59", 4: "2024-03-01 10:00:00"}
    views = [event(k, "2024-03-01 10:00:00", customer_id=k) for k in orders]
    data = write_shop(spark, scratch_dir, shop_orders=[order(k, at_, customer_id=k) for k, at_ in orders.items()],
                      order_lines=[line(k, k) for k in orders], web_logs=[*views, event(9, "2024-02-01 10:00:00", customer_id=2),
                                                                          event(10, "2024-03-01 10:00:00", customer_id=None)])
    found = journeys.product_view_conversion(spark, data).collect()
    assert [(r.viewers, r.buyers, r.conversion, r.anonymous_views) for r in found] == [(4, 2, 0.5, 1)]


def test_groups_of_a_segment_are_even_and_depend_on_the_seed(spark, data_root):
    draws = [{r.customer_id: r for r in journeys.reminder_test_groups(spark, f"{data_root}/sf0.001", seed).collect()} for seed in (1, 1, 2)]
    groups = [{key: r.test_group for key, r in draw.items()} for draw in draws]
    assert groups[0] == groups[1] != groups[2]
    for segment in {r.segment for r in draws[0].values()}:
        sizes = [sum(r.segment == segment and r.test_group == x for r in draws[0].values()) for x in ("remind", "control")]
        assert abs(sizes[0] - sizes[1]) <= 1


def test_steady_and_single_sales(spark, scratch_dir):
    weeks = [str(at("2024-01-03") + dt.timedelta(days=7 * k)) for k in range(26)]
    data = write_shop(spark, scratch_dir, shop_orders=[order(k, when) for k, when in enumerate(weeks)],
                      order_lines=[line(k, k, quantity=4) for k in range(26)] + [line(99, 25, product_id=7, quantity=8)])
    found = {r.product_id: tuple(r)[3:] for r in demand.product_demand_job(spark, data).collect()}
    assert found[100] == (0.1, 4.0, 0.0, 0.0)
    assert found[7] == (0.1, pytest.approx(0.8), 2.0, 2.0)
