"""Distributed helpers against brute-force versions, on generated rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions.positions import exact_quantiles, rank_bucket, with_position
from tillroll.functions.sequence import with_previous_time
from tillroll.functions.time import elapsed_days, parse_order_time
from tillroll.sources.tables import ORDERS, SchemaMismatch, read_table


def test_positions_match_a_sorted_list(spark):
    rng = random.Random(7)
    # Many ties on the value, a hot value holding a third of the rows, and nulls.
    values = [rng.choice([None, 1, 2, 3, 5]) if i % 3 else 4 for i in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int")
    got = {r["id"]: r["p"] for r in with_position(df, [F.col("v").asc_nulls_last(), F.col("id")], "p",
                                                   num_partitions=7).collect()}
    expected = sorted(range(len(values)), key=lambda i: (values[i] is None, values[i] or 0, i))
    assert [got[i] for i in expected] == list(range(len(values)))


def test_rank_bucket_formula(spark):
    df = spark.range(7).select(F.col("id").alias("p"), F.lit(7).alias("n"))
    got = [r["b"] for r in df.select(rank_bucket(F.col("p"), F.col("n"), 5).alias("b")).orderBy("p").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]
    one = spark.range(1).select(rank_bucket(F.lit(0), F.lit(1), 5).alias("b")).first()["b"]
    assert one == 1


@pytest.mark.parametrize("n", [1, 2, 5, 1001])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    data = rng.integers(-50, 500, size=n).astype(float)
    df = spark.createDataFrame([(float(x),) for x in data], "v double")
    qs = {"q10": 0.1, "q50": 0.5, "q99": 0.99}
    got = exact_quantiles(df, "v", qs, num_partitions=5).first()
    for name, q in qs.items():
        assert got[name] == pytest.approx(float(np.quantile(data, q)))


def test_exact_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_quantiles(df, "v", {"m": 0.5}).first()["m"] is None


def test_previous_time_matches_a_per_key_scan(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for oid in range(2000):
        key = 1 if oid % 3 == 0 else rng.randint(2, 40)
        rows.append((key, oid, base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 40))))
    df = spark.createDataFrame(rows, "k long, oid long, t timestamp_ntz")
    got = {r["oid"]: r["prev"] for r in with_previous_time(df, "k", "t", "oid", "prev").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for before, row in zip([None] + mine[:-1], mine):
            expected[row[1]] = before[2] if before else None
    assert got == expected


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", "2024-01-31 23:00:00"),
                                ("2024-01-01 00:00:00", "2023-12-31 23:00:00")], "a string, b string")
    got = [r["d"] for r in df.select(elapsed_days(F.col("a").cast("timestamp_ntz"),
                                                  F.col("b").cast("timestamp_ntz")).alias("d")).collect()]
    assert got == [30, -1]


def test_order_time_layouts(spark):
    texts = ["2024-03-05 07:08:09", "2024-03-05", "2024-3-5", " 2024-03-05", "2024-02-30", "noon", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["p"] for r in df.select(parse_order_time(F.col("t")).alias("p")).collect()]
    assert got == [dt.datetime(2024, 3, 5, 7, 8, 9), dt.datetime(2024, 3, 5), None, None, None, None, None, None]


def test_reader_rejects_a_changed_schema(spark, scratch_dir):
    path = f"{scratch_dir}/shop_orders.parquet"
    spark.createDataFrame([(1, "x")], "order_id string, customer_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, ORDERS)


def test_append_tables_aligns_drifted_schemas(spark):
    from tillroll.operators.appends import append_audit, append_tables
    jan = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, name string, qty int")
    feb = spark.createDataFrame([(2, "b"), (3, "c")], "id int, name string")
    filled = append_tables([("jan", jan), ("feb", feb)])
    assert sorted(filled.columns) == ["id", "name", "qty", "source"]
    assert sorted((r["source"], r["id"], r["qty"]) for r in filled.collect()) == [
        ("feb", 2, None), ("feb", 3, None), ("jan", 1, 10), ("jan", 2, 20)]
    common = append_tables([("jan", jan), ("feb", feb)], label=None, columns="common")
    assert common.columns == ["id", "name"] and common.count() == 4
    audit = {r["source"]: r for r in append_audit([("jan", jan.drop("qty")), ("feb", feb)]).collect()}
    assert audit["jan"]["slice_rows"] == 2 and audit["jan"]["union_all_rows"] == 4
    assert audit["feb"]["union_distinct_rows"] == 3


def test_head_per_group_with_a_hot_group(spark):
    from tillroll.operators.appends import head_per_group
    rng = random.Random(11)
    rows = [("hot" if i % 3 else f"g{rng.randint(0, 9)}", rng.randint(0, 10_000), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = sorted((r["g"], r["position"], r["id"])
                 for r in head_per_group(df, "g", [F.col("v"), F.col("id")], 3, buckets=8).collect())
    expected = []
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))[:3]
        expected += [(g, k + 1, r[2]) for k, r in enumerate(mine)]
    assert got == sorted(expected)


def test_csv_extracts_round_trip_to_the_same_ledger(spark, data_root, scratch_dir):
    from tillroll.operators.ledger import build_ledger
    from tillroll.sources import ShopData
    from tillroll.sources.tables import SCHEMAS, read_named
    source = f"{data_root}/odd"
    for name in SCHEMAS:
        (read_named(spark, source, name).write.option("header", True)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{scratch_dir}/{name}.csv"))
    from_csv = ShopData(spark, scratch_dir, fmt="csv")
    from_parquet = ShopData(spark, source)
    assert from_csv.ledger.exceptAll(from_parquet.ledger).count() == 0
    assert from_parquet.ledger.exceptAll(from_csv.ledger).count() == 0
    assert from_csv.logs.exceptAll(from_parquet.logs).count() == 0
    assert build_ledger(from_csv.orders, from_csv.lines).count() == from_parquet.ledger.count()


def test_command_line_lists_every_job():
    from tillroll.__main__ import jobs
    names = jobs()
    assert len(names) >= 105 and "revenue_briefing" in names and "daily_active_users_stream" in names


@pytest.mark.parametrize("best_sellers", [1, 4, 64])
def test_top_pairs_match_brute_force_with_large_baskets(spark, best_sellers):
    from collections import Counter
    from itertools import combinations
    from tillroll.operators.products import top_pairs
    rng = random.Random(best_sellers)
    baskets = {o: set(rng.sample(range(30), rng.randint(1, 4))) for o in range(400)}
    baskets[1000] = set(range(30))          # one order holding every item
    baskets[1001] = set(range(0, 30, 2))
    rows = [(o, i) for o, items in baskets.items() for i in items]
    held = spark.createDataFrame(rows, "order_id long, item long")
    counts = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [((r["a"], r["b"]), r["together"]) for r in top_pairs(held, "item", 5, best_sellers).collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == expected


def test_labeled_audit_equals_appending_the_slices(spark):
    from tillroll.operators.appends import append_audit, labeled_audit
    rows = [(1, "a", "m1"), (1, "a", "m1"), (2, "b", "m1"), (2, "b", "m2"), (3, "c", "m3")]
    table = spark.createDataFrame(rows, "id int, name string, source string")
    slices = [(m, table.where(F.col("source") == m).drop("source")) for m in ["m1", "m2", "m4"]]
    one_pass = sorted(tuple(r) for r in labeled_audit(table, "source", ["m1", "m2", "m4"]).collect())
    appended = sorted(tuple(r) for r in append_audit(slices).collect())
    assert one_pass == appended == [("m1", 3, 4, 2), ("m2", 1, 4, 2), ("m4", 0, 4, 2)]


def test_command_line_runs_a_job_and_writes_csv(spark, data_root, scratch_dir):
    from tillroll.__main__ import main
    out = f"{scratch_dir}/channel_summary"
    assert main(["run", "channel_summary", f"{data_root}/sf0.001", "--out", out, "--format", "csv"]) == 0
    written = spark.read.option("header", True).csv(out)
    assert written.columns[:2] == ["channel", "orders"] and written.count() == 3
