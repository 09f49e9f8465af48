"""Streaming pipelines: equal to the batch jobs, and resumable without double counting."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F

from builders import event, write_shop
from tillroll.plans import weblog
from tillroll.sources import ShopData
from tillroll.streaming.logs import StreamRun, daily_active_users_stream, product_interest_stream


def _table(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_streams_resume_after_new_files(spark, scratch_dir):
    # Made-up log: a customer active on two days, a copy re-delivered in a
    # later file, a late event for an earlier day and an anonymous visitor.
    first = [event(1, "2024-06-01 10:00:00", customer_id=1, product_id=7, event_type="cart"),
             event(2, "2024-06-02 10:00:00", customer_id=2, product_id=8),
             event(3, "2024-05-31 09:00:00", customer_id=None, product_id=7, event_type="purchase")]
    second = [event(2, "2024-06-02 10:00:00", customer_id=2, product_id=8),
              event(4, "2024-06-01 23:00:00", customer_id=3, product_id=8, event_type="purchase"),
              event(5, "2024-05-01 08:00:00", customer_id=1, product_id=9)]
    logs = f"{scratch_dir}/logs"
    write_shop(spark, f"{scratch_dir}/batch1", web_logs=first)
    write_shop(spark, f"{scratch_dir}/all", web_logs=first + second, shop_products=[{"product_id": 7}])
    products = ShopData(spark, f"{scratch_dir}/all").products
    spark.read.parquet(f"{scratch_dir}/batch1/web_logs.parquet").write.parquet(f"{logs}/part1")

    dau_run, interest_run = StreamRun(f"{scratch_dir}/dau"), StreamRun(f"{scratch_dir}/interest")
    daily_active_users_stream(spark, f"{logs}/*", dau_run).awaitTermination()
    product_interest_stream(spark, f"{logs}/*", products, interest_run).awaitTermination()
    assert len(dau_run.latest(spark).collect()) == 2

    write_shop(spark, f"{scratch_dir}/batch2", web_logs=second)
    spark.read.parquet(f"{scratch_dir}/batch2/web_logs.parquet").write.parquet(f"{logs}/part2")
    daily_active_users_stream(spark, f"{logs}/*", dau_run).awaitTermination()
    product_interest_stream(spark, f"{logs}/*", products, interest_run).awaitTermination()

    batch_dau = weblog.daily_active_users(spark, f"{scratch_dir}/all")
    assert _table(dau_run.latest(spark), "event_date", "active_customers") == _table(
        batch_dau, "event_date", "active_customers")
    batch_interest = weblog.product_interest(spark, f"{scratch_dir}/all")
    cols = ("rank", "product_id", "interest_score", "product_name", "category", "price")
    assert _table(interest_run.latest(spark), *cols) == _table(batch_interest, *cols)


def test_publishing_leaves_the_work_in_its_tasks(spark, scratch_dir):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    run = StreamRun(f"{scratch_dir}/run")
    run.publish(spark.range(0, 40, 1, 4).select(task("id").alias("task")), 0)
    assert {r.task for r in run.latest(spark).collect()} == {0, 1, 2, 3}
    assert len(spark.read.parquet(run.published).inputFiles()) == 1
