"""Jobs on made-up tables where one key holds a third of the rows.

One business account places a third of the orders, one product sits on a third
of the lines and events, one order has very many lines, one order row and one
line row are copied hundreds of times, and one session holds a third of the
log. The results must still equal the reference SQL.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import event, line, order, write_shop
from tests_compare import compare
from tillroll.plans import appends, cohorts, comparisons, customers, intake, journeys, ledger, ltv, portfolio, profiles, summaries, weblog

HOT_CUSTOMER, HOT_PRODUCT, HOT_SESSION = 777001, 100007, 42


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rng = random.Random(5)
    folder = str(tmp_path_factory.mktemp("skewed"))
    start = dt.datetime(2024, 1, 1)
    statuses = ["delivered", "shipped", "pending", "canceled", "returned", None]
    orders, lines, logs = [], [], []
    item = 0
    for oid in range(1, 1501):
        cust = HOT_CUSTOMER if oid % 3 == 0 else rng.randint(1, 300)
        when = (start + dt.timedelta(minutes=rng.randint(0, 181 * 24 * 60))).strftime("%Y-%m-%d %H:%M:%S")
        orders.append(order(oid, when, customer_id=cust, channel=rng.choice(["web", "app", "store"]),
                            status=rng.choice(statuses)))
        for _ in range(80 if oid == 7 else rng.randint(1, 3)):
            item += 1
            product = HOT_PRODUCT if item % 3 == 0 else 100000 + rng.randint(0, 90)
            lines.append(line(item, oid, product_id=product, quantity=rng.randint(1, 5),
                              unit_price=rng.choice([1000, 2500, 9900, None]),
                              discount=rng.choice(["0", "0.10", "0.23"])))
    orders += [orders[10]] * 400
    lines += [lines[20]] * 400
    for log_id in range(1, 3001):
        when = (start + dt.timedelta(seconds=rng.randint(0, 181 * 86400))).isoformat(sep=" ")
        logs.append(event(log_id, when, customer_id=rng.choice([None, HOT_CUSTOMER, rng.randint(1, 300)]),
                          session_id=HOT_SESSION if log_id % 3 == 0 else rng.randint(1, 400),
                          product_id=HOT_PRODUCT if log_id % 3 == 0 else 100000 + rng.randint(0, 90),
                          event_type=rng.choice(["view", "cart", "purchase", "search"])))
    products = [{"product_id": 100000 + p, "category": f"cat{p % 6}", "price": str(1000 + p)} for p in range(91) if p != 7]
    products.append({"product_id": HOT_PRODUCT, "category": "hot", "price": "2500"})
    custs = [{"customer_id": c, "birth_date": dt.date(1950 + c % 50, 1, 1)} for c in range(1, 301, 2)]
    custs.append({"customer_id": HOT_CUSTOMER, "birth_date": None})
    return write_shop(spark, folder, shop_orders=orders, order_lines=lines, web_logs=logs,
                      shop_products=products, shop_customers=custs)


@pytest.mark.parametrize("module, job", [
    (ledger, "ledger_lines"), (ledger, "ledger_audit"), (customers, "rfm_segments"),
    (cohorts, "second_purchase_facts"), (ltv, "repurchase_gaps"), (ltv, "churn_calendar"),
    (ltv, "ltv_concentration"), (weblog, "session_funnel"), (weblog, "product_interest"),
    (portfolio, "product_bundles"), (comparisons, "return_study_groups"), (appends, "monthly_slice_heads"),
    (journeys, "order_journeys"), (journeys, "session_duration_profile"), (journeys, "cart_reminders"),
    (intake, "raw_intake_job"), (profiles, "customer_profile_job"), (profiles, "segment_migration_job"),
])
def test_skewed_keys_keep_results_exact(spark, skewed, module, job):
    sql = getattr(module, job.upper() + "_SQL")
    problems = compare(getattr(module, job)(spark, skewed), skewed, sql)
    assert not problems, "\n".join(problems)


@pytest.fixture
def small_partitions(spark):
    """Let joins of small tables be planned like those of large ones."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("module, job", [
    (cohorts, "cohort_quality_fixed"), (cohorts, "cohort_quality_unbounded"), (cohorts, "cohort_channel_strata"),
    (ltv, "acquisition_cost_cap"), (comparisons, "return_repurchase_effect"), (comparisons, "first_discount_effect"),
    (summaries, "enriched_lines"),
])
def test_customer_with_a_third_of_the_rows_is_split(spark, skewed, small_partitions, module, job):
    result = getattr(module, job)(spark, skewed)
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
