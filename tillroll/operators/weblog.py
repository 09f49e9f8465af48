"""Web log analyses: session funnels, time-of-day conversion, daily active
users, product interest and reconciliation of logged purchases with orders.

The log is the largest table. Session-level flags are ``bool_or`` aggregates
(combined map-side, so a long session or a hot product never sits whole in one
task). Counting events requires re-delivered copies to count once; since
copies are exact, rows are filtered and projected to the needed columns
*before* the copies are removed, which keeps that shuffle small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.products import strip_text


# Interest weight per event type (other types score 0) and the boost for the
# recent month.
INTEREST_WEIGHTS = {"view": 1, "cart": 3, "purchase": 5}
RECENT_BOOST = 1.5
RECENT_YEAR, RECENT_MONTH = 2024, 6
MIN_CELL_SESSIONS = 30


def _has(event: str) -> Column:
    return F.bool_or(F.col("event_type") == event)


def session_flags(logs: DataFrame) -> DataFrame:
    """One row per session: start time and whether it reached each stage."""
    return (logs.groupBy("session_id")
            .agg(F.min("event_time").alias("start"),
                 F.coalesce(_has("view"), F.lit(False)).alias("view"),
                 F.coalesce(_has("cart"), F.lit(False)).alias("cart"),
                 F.coalesce(_has("purchase"), F.lit(False)).alias("purchase")))


def session_funnel(logs: DataFrame) -> DataFrame:
    """Sessions reaching view, cart and purchase (in any order) and the ratios."""
    return funnel_of_sessions(session_flags(logs))


def funnel_of_sessions(sessions: DataFrame) -> DataFrame:
    """The session funnel from per-session flags (see ``session_flags``)."""
    s = sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("view").alias("view_sessions"),
        F.count_if("cart").alias("cart_sessions"),
        F.count_if("purchase").alias("purchase_sessions"),
        F.count_if(F.col("purchase") & ~F.col("cart")).alias("purchase_without_cart"))

    def ratio(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return s.select("sessions", "view_sessions", "cart_sessions", "purchase_sessions",
                    ratio("cart_sessions", "view_sessions").alias("cart_over_view"),
                    ratio("purchase_sessions", "cart_sessions").alias("purchase_over_cart"),
                    ratio("purchase_sessions", "view_sessions").alias("purchase_over_view"),
                    "purchase_without_cart")


def hourly_conversion(logs: DataFrame) -> DataFrame:
    """Sessions and conversion by hour of session start; busiest and best hours."""
    return hourly_conversion_of_sessions(session_flags(logs))


def hourly_conversion_of_sessions(sessions: DataFrame) -> DataFrame:
    """Hourly conversion from per-session flags."""
    per = (sessions.groupBy(F.hour("start").alias("start_hour"))
           .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("purchase").alias("converted_sessions"))
           .withColumn("conversion_rate", F.col("converted_sessions") / F.col("sessions")))
    best = per.agg(
        F.max_by("start_hour", F.struct("sessions", -F.col("start_hour"))).alias("_busy"),
        F.max_by("start_hour", F.struct("conversion_rate", -F.col("start_hour"))).alias("_best"))
    return (per.crossJoin(F.broadcast(best))
            .select("start_hour", "sessions", "converted_sessions", "conversion_rate",
                    (F.col("start_hour") == F.col("_busy")).alias("is_busiest"),
                    (F.col("start_hour") == F.col("_best")).alias("is_best_converting")))


def weekday_hour_conversion(logs: DataFrame, min_sessions: int = MIN_CELL_SESSIONS) -> DataFrame:
    """All 168 weekday x hour cells: sessions (0 if none) and rate on thick cells."""
    return weekday_hour_conversion_of_sessions(session_flags(logs), min_sessions)


def weekday_hour_conversion_of_sessions(sessions: DataFrame, min_sessions: int = MIN_CELL_SESSIONS) -> DataFrame:
    """The weekday x hour grid from per-session flags."""
    spark = sessions.sparkSession
    cells = (sessions
             .groupBy(F.weekday("start").alias("weekday"), F.hour("start").alias("start_hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("purchase").alias("conv")))
    grid = (spark.range(7).select(F.col("id").cast("int").alias("weekday"))
            .crossJoin(spark.range(24).select(F.col("id").cast("int").alias("start_hour"))))
    joined = F.broadcast(grid).join(cells, ["weekday", "start_hour"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select("weekday", "start_hour", n.alias("sessions"),
                         F.when(n >= min_sessions, F.col("conv") / n).alias("conversion_rate"))


def daily_active_users(logs: DataFrame) -> DataFrame:
    """Distinct logged-in customers per calendar date of the event."""
    return (logs.where(F.col("customer_id").isNotNull())
            .groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.count_distinct("customer_id").alias("active_customers")))


def daily_active_users_mismatch(dau: DataFrame, logs: DataFrame) -> DataFrame:
    """Dates where ``dau`` differs from a one-pass count of distinct (date, customer).

    The second count is planned differently (distinct pairs first, then a
    plain count), so agreement checks the result rather than repeating it.
    """
    pairs = (logs.where(F.col("customer_id").isNotNull())
             .select(F.to_date("event_time").alias("event_date"), "customer_id").distinct()
             .groupBy("event_date").agg(F.count(F.lit(1)).alias("_check")))
    return (dau.join(pairs, "event_date", "full")
            .where(~F.col("active_customers").eqNullSafe(F.col("_check"))))


def interest_points(events: DataFrame, weights: dict[str, float] = INTEREST_WEIGHTS,
                    boost: float = RECENT_BOOST, year: int = RECENT_YEAR, month: int = RECENT_MONTH) -> Column:
    """Score of one event: weight of its type x boost in the recent month."""
    weight = F.coalesce(*[F.when(F.col("event_type") == t, F.lit(float(w))) for t, w in weights.items()],
                        F.lit(0.0))
    recent = (F.year("event_time") == year) & (F.month("event_time") == month)
    return weight * F.when(recent, F.lit(float(boost))).otherwise(F.lit(1.0))


def interest_scores(web_logs: DataFrame, **score_args) -> DataFrame:
    """Per product: summed interest points; events with equal log_id count once."""
    events = (web_logs.where(F.col("product_id").isNotNull())
              .select("log_id", "product_id", interest_points(web_logs, **score_args).alias("points"))
              .dropDuplicates(["log_id"]))
    return events.groupBy("product_id").agg(F.sum("points").alias("interest_score"))


def top_interest(scores: DataFrame, products: DataFrame, top: int = 20) -> DataFrame:
    """Top products by score (ties by id) with name, trimmed category and raw price."""
    order = [F.col("interest_score").desc(), F.col("product_id").asc()]
    best = scores.orderBy(*order).limit(top)
    catalogue = (products.dropDuplicates()
                 .select("product_id", "product_name", strip_text(F.col("category")).alias("category"),
                         "price"))
    return (best.join(catalogue, "product_id", "left")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "product_id", F.col("interest_score").cast("double").alias("interest_score"),
                    "product_name", "category", "price"))


def logged_purchases(web_logs: DataFrame) -> DataFrame:
    """Purchase events of logged-in customers, re-delivered copies removed."""
    return (web_logs.where((F.col("event_type") == "purchase") & F.col("customer_id").isNotNull())
            .select("log_id", "customer_id", "event_time").dropDuplicates(["log_id"]))


def web_orders(net: DataFrame) -> DataFrame:
    """Distinct net web orders with customer and time."""
    return net.where(F.col("channel") == "web").select("order_id", "customer_id", "order_datetime").distinct()


def log_order_totals(web_logs: DataFrame, net: DataFrame, purchases: DataFrame | None = None) -> DataFrame:
    """Logged purchases and their customers against net web orders, plus anonymous events.

    ``purchases`` may be a stored ``logged_purchases`` table, so several
    reconciliations share one pass over the log.
    """
    purchases = (logged_purchases(web_logs) if purchases is None else purchases).agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.count_distinct("customer_id").alias("purchase_customers"))
    orders = web_orders(net).agg(F.count(F.lit(1)).alias("web_orders"),
                                 F.count_distinct("customer_id").alias("web_order_customers"))
    anonymous = (web_logs.where(F.col("customer_id").isNull()).select("log_id")
                 .agg(F.count_distinct("log_id").alias("anonymous_events")))
    return (purchases.crossJoin(orders).crossJoin(anonymous)
            .select("purchase_events", "purchase_customers", "web_orders", "web_order_customers",
                    "anonymous_events"))


def log_order_monthly(web_logs: DataFrame, net: DataFrame, purchases: DataFrame | None = None) -> DataFrame:
    """Monthly sums of daily order and logged-purchase counts on one month spine."""
    purchases = logged_purchases(web_logs) if purchases is None else purchases
    o_daily = (web_orders(net).groupBy(F.to_date("order_datetime").alias("d"))
               .agg(F.count(F.lit(1)).alias("o"), F.count_distinct("customer_id").alias("oc")))
    l_daily = (purchases.groupBy(F.to_date("event_time").alias("d"))
               .agg(F.count(F.lit(1)).alias("l"), F.count_distinct("customer_id").alias("lc")))
    o_month = o_daily.groupBy(F.trunc("d", "month").alias("month")).agg(
        F.sum("o").alias("web_orders"), F.sum("oc").alias("order_customer_days"))
    l_month = l_daily.groupBy(F.trunc("d", "month").alias("month")).agg(
        F.sum("l").alias("purchase_events"), F.sum("lc").alias("log_customer_days"))
    o_range = o_month.agg(F.min("month").alias("o_lo"), F.max("month").alias("o_hi"))
    l_range = l_month.agg(F.min("month").alias("l_lo"), F.max("month").alias("l_hi"))
    ranges = o_range.crossJoin(l_range)
    spine = ranges.select(
        F.explode(F.sequence(F.least("o_lo", "l_lo"), F.greatest("o_hi", "l_hi"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "o_lo", "o_hi", "l_lo", "l_hi")
    joined = spine.join(o_month, "month", "left").join(l_month, "month", "left")
    in_o = (F.col("month") >= F.col("o_lo")) & (F.col("month") <= F.col("o_hi"))
    in_l = (F.col("month") >= F.col("l_lo")) & (F.col("month") <= F.col("l_hi"))

    def side(col: str, inside: Column) -> Column:
        return F.when(inside, F.coalesce(F.col(col), F.lit(0))).cast("bigint").alias(col)

    return joined.select("month", side("web_orders", in_o), side("order_customer_days", in_o),
                         side("purchase_events", in_l), side("log_customer_days", in_l))


def log_order_match(web_logs: DataFrame, net: DataFrame, purchases: DataFrame | None = None) -> DataFrame:
    """Customer-days with a web order, a logged purchase, or both; match rate."""
    purchases = logged_purchases(web_logs) if purchases is None else purchases
    o = (web_orders(net).select("customer_id", F.to_date("order_datetime").alias("d")).distinct()
         .withColumn("_o", F.lit(True)))
    lg = (purchases.select("customer_id", F.to_date("event_time").alias("d")).distinct()
          .withColumn("_l", F.lit(True)))
    counts = o.join(lg, ["customer_id", "d"], "full").agg(
        F.count_if(F.col("_o") & F.col("_l").isNull()).alias("orders_only"),
        F.count_if(F.col("_l") & F.col("_o").isNull()).alias("logs_only"),
        F.count_if(F.col("_o") & F.col("_l")).alias("both"))
    return counts.withColumn("match_rate", F.try_divide(
        F.col("both").cast("double"), (F.col("both") + F.col("orders_only")).cast("double")))
