"""Learn who buys again soon, and score current buyers.

The inputs of a customer are three whole numbers. Customers with equal inputs and
outcome are counted together before the fit, so its steps run over a table whose
size depends on how many different combinations occur, not on the customers.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import elapsed_days, ts_literal

INPUTS = ["recency", "frequency", "visits"]
MODEL_SCHEMA = "term string, coefficient double, mean double, deviation double"


def month_before(at: str) -> tuple[str, str]:
    """First moments of the last whole calendar month before ``at`` and of the month after it."""
    end = dt.datetime.fromisoformat(at).replace(day=1, hour=0, minute=0, second=0)
    return str((end - dt.timedelta(days=1)).replace(day=1)), str(end)


def customer_snapshot(net: DataFrame, web_logs: DataFrame, at: str) -> DataFrame:
    """Customers with a net order before ``at``: recency in days, orders so far, visits in the month before."""
    orders = net.where(F.col("order_datetime") < ts_literal(at)).select("customer_id", "order_id", "order_datetime").distinct()
    buyers = orders.groupBy("customer_id").agg(
        elapsed_days(F.max("order_datetime"), ts_literal(at)).alias("recency"), F.count(F.lit(1)).alias("frequency"))
    first, last = month_before(at)
    seen = (web_logs.where((F.col("event_time") >= ts_literal(first)) & (F.col("event_time") < ts_literal(last)))
            .where("customer_id is not null and session_id is not null").select("customer_id", "session_id").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("visits")))
    return buyers.join(seen, "customer_id", "left").select(
        "customer_id", "recency", "frequency", F.coalesce("visits", F.lit(0)).alias("visits"))


def with_outcome(snapshot: DataFrame, net: DataFrame, start: str, end: str) -> DataFrame:
    """(inputs, bought, customers): how many customers of a snapshot had an order in ``[start, end)`` or not."""
    later = (net.where((F.col("order_datetime") >= ts_literal(start)) & (F.col("order_datetime") < ts_literal(end)))
             .select("customer_id").distinct().withColumn("_later", F.lit(1)))
    outcome = F.coalesce("_later", F.lit(0)).alias("bought")
    return snapshot.join(later, "customer_id", "left").groupBy(*INPUTS, outcome).agg(F.count(F.lit(1)).alias("customers"))


def _scaled(name: str, mean: float, deviation: float) -> Column:
    return (F.log1p(name) - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)


def fit_propensity(counted: DataFrame, penalty: float = 0.005, most_steps: int = 100) -> DataFrame | None:
    """Fit a logistic regression by Newton's method; each step is one aggregate over ``counted``.

    Minimises the mean log loss plus ``penalty`` times the squared coefficients,
    the intercept's left out. Returns a row per term with its coefficient and the
    mean and deviation that scale its input, or None if all outcomes are equal.
    """
    weight, values = F.col("customers"), {name: F.log1p(name) for name in INPUTS}
    first = counted.agg(F.sum(weight).alias("n"), F.sum(weight * F.col("bought")).alias("bought"), *[
        expr.alias(f"{name}_{what}") for name, x in values.items()
        for what, expr in (("sum", F.sum(weight * x)), ("low", F.min(x)), ("high", F.max(x)))]).first()
    total = first["n"] or 0
    if not total or first["bought"] in (0, total):
        return None
    means = [first[f"{name}_sum"] / total for name in INPUTS]
    spread = counted.agg(*[F.sum(weight * (values[name] - F.lit(mean)) ** 2).alias(name) for name, mean in zip(INPUTS, means)]).first()
    deviations = [math.sqrt(spread[name] / total) if first[f"{name}_low"] < first[f"{name}_high"] else 0.0 for name in INPUTS]

    terms = [F.lit(1.0), *[_scaled(*x) for x in zip(INPUTS, means, deviations)]]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    ridge = np.diag([0.0] + [2 * penalty] * len(INPUTS))

    def evaluate(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature at ``b``."""
        z = sum(F.lit(float(x)) * term for x, term in zip(b, terms))
        chance = 1 / (1 + F.exp(-z))
        loss = F.greatest(z, F.lit(0.0)) - z * F.col("bought") + F.log1p(F.exp(-F.abs(z)))
        row = counted.agg(F.sum(weight * loss), *[F.sum(weight * (chance - F.col("bought")) * x) for x in terms],
                          *[F.sum(weight * chance * (1 - chance) * terms[i] * terms[j]) for i, j in pairs]).first()
        found = np.array(row, float) / total
        curvature = np.zeros((len(terms), len(terms)))
        for (i, j), x in zip(pairs, found[1 + len(terms):]):
            curvature[i, j] = curvature[j, i] = x
        return found[0] + b @ ridge @ b / 2, found[1:1 + len(terms)] + ridge @ b, curvature + ridge

    b = np.zeros(len(terms))
    loss, slope, curvature = evaluate(b)
    for _ in range(most_steps):
        step = np.linalg.solve(curvature, slope)
        if abs(step).max() < 1e-10:
            break
        new = evaluate(b - step)
        while new[0] > loss + 1e-12 and abs(step).max() >= 1e-10:  # too far: go half the way
            step = step / 2
            new = evaluate(b - step)
        b, (loss, slope, curvature) = b - step, new
    rows = [("intercept", float(b[0]), None, None), *zip(INPUTS, map(float, b[1:]), means, deviations)]
    return counted.sparkSession.createDataFrame(rows, MODEL_SCHEMA)


def score_propensity(snapshot: DataFrame, model: DataFrame | None) -> DataFrame:
    """Add the ``probability`` of an order in the coming month; null without a model."""
    if model is None:
        return snapshot.withColumn("probability", F.lit(None).cast("double"))
    terms = {row["term"]: row for row in model.collect()}  # one row per input
    z = sum((F.lit(terms[name]["coefficient"]) * _scaled(name, terms[name]["mean"], terms[name]["deviation"]) for name in INPUTS),
            F.lit(terms["intercept"]["coefficient"]))
    return snapshot.withColumn("probability", 1 / (1 + F.exp(-z)))
