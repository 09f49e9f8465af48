"""Hand-built edge cases with hand-computed answers.

All rows are made up for the tests. Each test writes a tiny raw data folder and
runs the job as a user would, from the folder.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from builders import event, line, order, write_shop
from tillroll.plans import (
    cohorts, comparisons, customers, discounts, ledger, ltv, portfolio, streams, summaries, timeseries, weblog,
)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_line_amount_and_copies(spark, scratch_dir):
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(1), order(1)],
                      order_lines=[line(10, 1, quantity=2, unit_price="10000", discount="0.10")] * 2)
    out = ledger.net_ledger(spark, data).collect()
    assert len(out) == 1
    assert out[0]["line_amount"] == Decimal("18000.0000")


def test_order_time_parsing_and_period(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_orders=[
        order(1, "2024-01-01 00:00:00"), order(2, "2024-07-01 00:00:00"), order(3, ""), order(4, None),
        order(5, "2024-02-30 10:00:00"), order(6, "2024-05-06"), order(7, "31/03/2024 14:20"),
        order(8, "2023-12-31 23:59:59")])
    kept = rows(ledger.valid_orders(spark, data), "order_id", "order_datetime")
    assert kept == [(1, dt.datetime(2024, 1, 1)), (6, dt.datetime(2024, 5, 6))]
    audit = dict(rows(ledger.ledger_audit(spark, data), "stage", "removed_rows"))
    assert audit["orders_without_time"] == 4
    assert audit["orders_outside_period"] == 6
    assert audit["orders_with_time_outside_period"] == 2


def test_net_status_rules(spark, scratch_dir):
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(1, status="pending"), order(2, status=None), order(3, status="canceled"),
                                   order(4, status="returned")],
                      order_lines=[line(i, i) for i in range(1, 5)])
    assert rows(ledger.ledger_lines(spark, data), "order_id", "is_net") == [
        (1, True), (2, True), (3, False), (4, False)]


def test_price_classes(spark, scratch_dir):
    prices = {1: "1,200", 2: "900원", 3: "68600.0", 4: "0", 5: "-5", 6: "abc", 7: None, 8: " 13,900원 "}
    data = write_shop(spark, scratch_dir,
                      shop_products=[{"product_id": k, "price": v} for k, v in prices.items()])
    got = {r["product_id"]: (r["price_class"], r["price"]) for r in portfolio.price_diagnosis(spark, data).collect()}
    assert got == {1: ("ok", Decimal("1200.00")), 2: ("ok", Decimal("900.00")), 3: ("ok", Decimal("68600.00")),
                   4: ("zero", Decimal("0.00")), 5: ("negative", Decimal("-5.00")), 6: ("bad_format", None),
                   7: ("missing", None), 8: ("ok", Decimal("13900.00"))}


def test_category_trim_keeps_inner_text(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_products=[
        {"product_id": 1, "category": " garden\t"}, {"product_id": 2, "category": " Home Decor "}])
    assert rows(portfolio.clean_products(spark, data), "product_id", "category") == [(1, "garden"), (2, "Home Decor")]


def test_second_purchase_thirty_day_edge(spark, scratch_dir):
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(1, "2024-01-01 00:00:00", customer_id=1),
                                   order(2, "2024-01-31 23:00:00", customer_id=1),
                                   order(3, "2024-01-01 00:00:00", customer_id=2),
                                   order(4, "2024-02-01 00:00:00", customer_id=2),
                                   order(5, "2024-01-05 00:00:00", customer_id=3)],
                      order_lines=[line(i, i) for i in range(1, 6)])
    got = rows(cohorts.second_purchase_facts(spark, data), "customer_id", "gap_days", "converted")
    assert got == [(1, 30, True), (2, 31, False), (3, None, False)]


def test_return_study_repurchase_needs_a_full_day(spark, scratch_dir):
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(1, "2024-02-01 00:00:00", customer_id=1, status="returned"),
                                   order(2, "2024-02-01 23:00:00", customer_id=1),
                                   order(3, "2024-02-01 00:00:00", customer_id=2, status="returned"),
                                   order(4, "2024-02-02 00:00:00", customer_id=2)],
                      order_lines=[line(i, i) for i in range(1, 5)])
    effect = rows(comparisons.return_repurchase_effect(spark, data), "stratum", "study_group", "repurchasers")
    assert ("all", "exposed", 1) in effect


def test_recency_elapsed_against_calendar_days(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_orders=[order(1, "2024-06-30 12:00:00")],
                      order_lines=[line(1, 1)], shop_customers=[{"customer_id": 1}])
    assert rows(customers.rfm_values(spark, data), "customer_id", "recency") == [(1, 0)]
    cal = {r["measure"]: r for r in ltv.churn_calendar(spark, data).collect()}
    assert cal["recency_days"]["max"] == 1.0


def test_rfm_frequency_scores_for_seven_buyers(spark, scratch_dir):
    orders_, lines_ = [], []
    oid = 0
    for cust in range(1, 8):
        for k in range(cust):
            oid += 1
            orders_.append(order(oid, f"2024-03-{k + 1:02d} 10:00:00", customer_id=cust))
            lines_.append(line(oid, oid))
    data = write_shop(spark, scratch_dir, shop_orders=orders_, order_lines=lines_,
                      shop_customers=[{"customer_id": c} for c in range(1, 9)])
    seg = {r["customer_id"]: r for r in customers.rfm_segments(spark, data).collect()}
    assert [seg[c]["f_score"] for c in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]
    assert seg[8]["segment"] == "no_purchase" and seg[8]["f_score"] is None


def test_fixed_tier_cuts_are_right_closed(spark, scratch_dir):
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(1, customer_id=1), order(2, customer_id=2)],
                      order_lines=[line(1, 1, unit_price="300000"), line(2, 2, unit_price="1000000")],
                      shop_customers=[{"customer_id": 1}, {"customer_id": 2}])
    tiers = rows(customers.membership_tiers(spark, data).where("plan = 'B'"), "tier", "customers")
    assert tiers == [("gold", 1), ("silver", 1)]


def test_retention_cells(spark, scratch_dir):
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(1, "2024-01-10 10:00:00", customer_id=1),
                                   order(2, "2024-03-10 10:00:00", customer_id=1),
                                   order(3, "2024-06-10 10:00:00", customer_id=2)],
                      order_lines=[line(i, i) for i in range(1, 4)])
    cells = {(r["cohort_month"], r["month_offset"]): r for r in cohorts.retention_matrix(spark, data).collect()}
    jan, jun = dt.date(2024, 1, 1), dt.date(2024, 6, 1)
    assert cells[(jan, 1)]["active_customers"] == 0 and cells[(jan, 1)]["retention"] == 0.0
    assert cells[(jan, 2)]["retention"] == 1.0
    assert cells[(jun, 1)]["observable"] is False and cells[(jun, 1)]["retention"] is None


def test_session_funnel_counts_direct_purchases(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, web_logs=[
        event(1, "2024-03-01 10:00:00", session_id=1, event_type="purchase"),
        event(2, "2024-03-01 10:00:00", session_id=2, event_type="purchase"),
        event(3, "2024-03-01 10:00:00", session_id=3, event_type="view"),
        event(4, "2024-03-01 10:01:00", session_id=3, event_type="cart")])
    f = weblog.session_funnel(spark, data).first()
    assert f["purchase_over_cart"] == 2.0 and f["purchase_without_cart"] == 2


def test_thin_cells_hide_their_rate(spark, scratch_dir):
    logs = [event(i, "2024-03-04 10:00:00", session_id=i) for i in range(29)]
    logs += [event(100 + i, "2024-03-04 11:00:00", session_id=100 + i) for i in range(30)]
    data = write_shop(spark, scratch_dir, web_logs=logs)
    grid = {(r["weekday"], r["start_hour"]): r for r in weblog.weekday_hour_conversion(spark, data).collect()}
    assert len(grid) == 168
    assert grid[(0, 10)]["sessions"] == 29 and grid[(0, 10)]["conversion_rate"] is None
    assert grid[(0, 11)]["conversion_rate"] == 0.0


def test_average_ranks(spark):
    from pyspark.sql import functions as F
    from tillroll.operators.products import average_rank
    df = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 20.0)], "k int, v double")
    got = rows(df.select("k", average_rank(F.col("v")).alias("r")), "k", "r")
    assert got == [(1, 1.5), (2, 1.5), (3, 3.0)]


def test_category_lift_support(spark, scratch_dir):
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(i) for i in range(1, 5)],
                      order_lines=[line(1, 1, product_id=1), line(2, 1, product_id=2), line(3, 2, product_id=1),
                                   line(4, 2, product_id=2), line(5, 3, product_id=1), line(6, 4, product_id=3)],
                      shop_products=[{"product_id": 1, "category": "A"}, {"product_id": 2, "category": "B"},
                                     {"product_id": 3, "category": "C"}])
    top = portfolio.category_lift(spark, data).first()
    assert (top["category_a"], top["category_b"], top["support"]) == ("A", "B", 0.5)
    assert top["lift"] == pytest.approx(4 / 3)


def test_discount_band_edges(spark, scratch_dir):
    discs = ["0", "0.10", "0.20", "0.23"]
    data = write_shop(spark, scratch_dir, shop_orders=[order(i) for i in range(1, 5)],
                      order_lines=[line(i, i, discount=d) for i, d in enumerate(discs, start=1)],
                      shop_products=[{"product_id": 100}])
    assert rows(discounts.discount_bands(spark, data), "band", "units") == [
        ("0-10", 1), ("10-20", 1), ("full_price", 1), ("over_20", 1)]


def test_first_discount_band_by_units(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_orders=[order(1, "2024-01-05 10:00:00")],
                      order_lines=[line(1, 1, quantity=3, discount="0.10")])
    assert rows(comparisons.first_discount_effect(spark, data), "band", "customers") == [("low", 1)]


def test_ltv_median_and_p90(spark, scratch_dir):
    amounts = [1, 2, 3, 10]
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(i, customer_id=i) for i in range(1, 5)],
                      order_lines=[line(i, i, unit_price=a) for i, a in enumerate(amounts, start=1)],
                      shop_products=[{"product_id": 100}])
    rev = {r["measure"]: r for r in ltv.ltv_distribution(spark, data).collect()}["revenue"]
    assert rev["median"] == pytest.approx(2.5) and rev["p90"] == pytest.approx(7.9)


def test_nine_customers_have_no_top_tenth(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_orders=[order(i, customer_id=i) for i in range(1, 10)],
                      order_lines=[line(i, i) for i in range(1, 10)])
    c = ltv.ltv_concentration(spark, data).first()
    assert (c["customers"], c["top_customers"], c["top_share"]) == (9, 0, 0.0)


@pytest.mark.parametrize("gap_days, alert", [(25, 20), (35, 40)])
def test_alert_line_rounds_half_to_even(spark, scratch_dir, gap_days, alert):
    first = dt.datetime(2024, 1, 1, 10)
    times = [first + dt.timedelta(days=gap_days * k) for k in range(3)]
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(k + 1, t.strftime("%Y-%m-%d %H:%M:%S")) for k, t in enumerate(times)])
    cal = {r["measure"]: r for r in ltv.churn_calendar(spark, data).collect()}
    assert cal["gap_days"]["p75"] == gap_days and cal["gap_days"]["alert_line"] == alert


def test_weekly_trend_zero_weeks(spark, scratch_dir):
    data = write_shop(spark, scratch_dir,
                      shop_orders=[order(1, "2024-01-07 10:00:00"), order(2, "2024-01-22 10:00:00")],
                      order_lines=[line(1, 1), line(2, 2)])
    weeks = rows(timeseries.weekly_trend(spark, data), "week_ending", "revenue", "ma4")
    assert [w[1] for w in weeks] == [1000.0, 0.0, 0.0, 1000.0]
    assert [w[2] is None for w in weeks] == [True, True, True, False]


def test_daily_active_users_ignores_copies_and_anonymous(spark, scratch_dir):
    logs = [event(1, "2024-03-01 10:00:00", customer_id=7), event(1, "2024-03-01 10:00:00", customer_id=7),
            event(2, "2024-03-01 11:00:00", customer_id=7), event(3, "2024-03-01 12:00:00", customer_id=None)]
    data = write_shop(spark, scratch_dir, web_logs=logs)
    assert rows(weblog.daily_active_users(spark, data), "event_date", "active_customers") == [(dt.date(2024, 3, 1), 1)]
    assert rows(streams.daily_active_users_stream(spark, data), "event_date", "active_customers") == [
        (dt.date(2024, 3, 1), 1)]


def test_age_band_edges(spark, scratch_dir):
    births = {1: dt.date(2024, 1, 1), 2: dt.date(1995, 1, 1), 3: dt.date(1994, 1, 1), 4: dt.date(1923, 1, 1)}
    data = write_shop(spark, scratch_dir,
                      shop_customers=[{"customer_id": k, "birth_date": v} for k, v in births.items()])
    assert rows(summaries.age_bands(spark, data), "band_order", "customers") == [(1, 1), (2, 1), (3, 0)]


def test_repeated_master_rows_never_multiply_lines(spark, scratch_dir):
    data = write_shop(spark, scratch_dir, shop_orders=[order(1, customer_id=5)], order_lines=[line(1, 1)],
                      shop_customers=[{"customer_id": 5, "city": "A"}, {"customer_id": 5, "city": "B"}])
    assert summaries.enriched_lines(spark, data).count() == 1
    audit = summaries.join_fanout_audit(spark, data).first()
    assert (audit["inflated_rows"], audit["deduplicated_rows"], audit["extra_rows"]) == (2, 1, 1)


def test_kpi_report_strict_mode_stops_before_writing(spark, scratch_dir):
    from tillroll.operators.kpis import KpiCheckFailed
    from tillroll.plans import kpis
    # Made-up log: two purchase-only sessions and one view session in March,
    # so the month's funnel conversion is 2 and its check fails.
    logs = [event(1, "2024-03-01 10:00:00", session_id=1, event_type="purchase"),
            event(2, "2024-03-01 10:00:00", session_id=2, event_type="purchase"),
            event(3, "2024-03-01 10:00:00", session_id=3, event_type="view")]
    data = write_shop(spark, f"{scratch_dir}/data", shop_orders=[order(1)], order_lines=[line(1, 1)], web_logs=logs)
    out = f"{scratch_dir}/report"
    with pytest.raises(KpiCheckFailed, match="funnel_conversion_in_range"):
        kpis.monthly_kpi_report(spark, data, output_dir=out)
    assert not os.path.exists(out)
    report = kpis.monthly_kpi_report(spark, data, strict=False, output_dir=out)
    assert report.count() == 6
    again = kpis.monthly_kpi_report(spark, data, strict=False, output_dir=out)
    assert again.count() == 6
    files = spark.read.option("header", True).csv(f"{out}/monthly_report_csv")
    assert files.count() == 6 and "channel_aov" not in files.columns


def test_enrichment_counts_match_the_join(spark, scratch_dir):
    from tillroll.operators.demographics import enrichment_counts
    from tillroll.sources import ShopData
    data = write_shop(spark, scratch_dir, shop_orders=[order(1, customer_id=5), order(2, customer_id=6)],
                      order_lines=[line(1, 1), line(2, 1), line(3, 2)],
                      shop_customers=[{"customer_id": 5}, {"customer_id": 5, "city": "B"}])
    shop = ShopData(spark, data)
    counts = enrichment_counts(shop.ledger, shop.customers).first()
    assert (counts["lines_before"], counts["lines_after"]) == (3, 2)
    assert summaries.enriched_lines(spark, data).count() == 2


def test_category_lift_reads_each_table_once(spark, scratch_dir, capsys):
    products = [{"product_id": k, "category": c} for k, c in enumerate(["a", "b", "c"])]
    held = {1: [0, 1, 1], 2: [0, 1, 2], 3: [0], 4: [99], 5: [2]}  # 99 is in no catalogue
    lines = [line(10 * k + n, k, product_id=p) for k, items in held.items() for n, p in enumerate(items)]
    folder = write_shop(spark, scratch_dir, shop_products=products, shop_orders=[order(k) for k in held], order_lines=lines)
    found = portfolio.category_lift(spark, folder)
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 3
    assert [(r.category_a, r.category_b, r.together, r.support, r.expected) for r in found.collect()] == [
        ("a", "b", 2, 0.4, 1.2), ("b", "c", 1, 0.2, 0.8), ("a", "c", 1, 0.2, 1.2)]
