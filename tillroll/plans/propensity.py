"""The job that scores who will buy again soon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import propensity as R
from tillroll.plans.common import RunOutput
from tillroll.sources import ShopData


def repurchase_propensity_job(spark: SparkSession, data_dir: str, fit_at: str = "2024-06-01 00:00:00",
                              score_at: str = "2024-07-01 00:00:00", output_dir: str | None = None) -> DataFrame:
    """Learn from the buyers before ``fit_at`` who ordered until ``score_at``, and score the buyers at ``score_at``.

    Writes the fitted ``model`` as a table, so that later months can be scored
    with ``score_propensity``. All probabilities are null, and there is no model,
    if everyone or no one bought again.
    """
    shop = ShopData(spark, data_dir, period_end=score_at)
    out = RunOutput(spark, "repurchase_propensity", output_dir)
    orders = out.write(shop.net.select("customer_id", "order_id", "order_datetime").distinct(), "orders")
    known = R.customer_snapshot(orders, shop.web_logs, fit_at)
    model = R.fit_propensity(out.write(R.with_outcome(known, orders, fit_at, score_at), "outcomes"))
    if model is not None:
        model = out.write(model, "model")
    return R.score_propensity(R.customer_snapshot(orders, shop.web_logs, score_at), model)
