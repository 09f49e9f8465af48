"""Site visits beside orders: journeys before an order, session lengths, cart reminders.

The web log names re-delivered events by a repeated ``log_id``; they count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.facts import stored_facts
from tillroll.functions.positions import exact_quantiles_by, with_position
from tillroll.functions.running import with_running
from tillroll.functions.time import MICROS_PER_DAY, ts_literal
from tillroll.operators.ledger import PERIOD_END, PERIOD_START, in_period, order_facts

JOURNEY_DAYS = 7
REMINDER_HOURS = 24
CLOCK_START = "2024-01-01 00:00:00"  # earlier event times come from reset device clocks


def _visit_spans(events: DataFrame, days: int) -> DataFrame:
    """(customer_id, from, until, follows): when an order would see a session in the ``days`` before it.

    Those times run from each event to ``days`` later. Within a period of that
    length they are one span; the span of the next period begins after it, or
    where it ends (``follows``), so that a session never counts twice.
    """
    period = F.floor(F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), F.col("event_time")) / (MICROS_PER_DAY * days))
    spans = (events.where("session_id is not null").groupBy("customer_id", "session_id", period.alias("period"))
             .agg(F.min("event_time").alias("from"), (F.max("event_time") + F.expr(f"interval {days} days")).alias("until"))
             .groupBy("customer_id", "session_id")  # one element per period that the session touches
             .agg(F.array_sort(F.collect_list(F.struct("from", "until"))).alias("spans")))

    def after_last(span: Column, k: Column) -> Column:
        last = F.when(k > 0, F.get("spans", k - 1)["until"])
        follows = F.coalesce(span["from"] <= last, F.lit(False))
        return F.struct(F.when(follows, last).otherwise(span["from"]).alias("from"), span["until"].alias("until"), follows.alias("follows"))

    return spans.select("customer_id", "session_id", F.inline(F.transform("spans", after_last)))


def order_journeys(net: DataFrame, web_logs: DataFrame, days: int = JOURNEY_DAYS, channel: str = "web") -> DataFrame:
    """Every order of a channel with the customer's site visits in the ``days`` before it.

    An event counts for every order whose window it falls in. Pairing them would
    cost the product of both for an account with very many orders and visits.
    Instead all of them form one timeline per customer: an event adds to the
    counts when it happens and is taken off again when the window has passed it,
    and an order reads the counts off.
    """
    orders = order_facts(net.where(F.col("channel") == channel)).select("order_id", "customer_id", "order_datetime", "order_amount")
    events = (web_logs.select("log_id", "customer_id", "event_time", "event_type", "session_id").dropDuplicates(["log_id"])
              .join(orders.select("customer_id").distinct(), "customer_id", "left_semi"))
    later = F.col("event_time") + F.expr(f"interval {days} days")
    views, carts = ((F.col("event_type") == x).cast("int") for x in ("view", "cart"))

    def item(at: Column, step: int, key: str, **values: Column) -> Column:
        kinds = {"visits": "long", "views": "long", "carts": "long", "touched": "timestamp_ntz", "session": "long", "amount": "decimal(38,4)"}
        return F.struct(at.alias("at"), F.lit(step).alias("step"), F.col(key).alias("key"),
                        *[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])

    # At one moment events come first, then orders, then what has passed, then spans that follow one.
    happened = item(F.col("event_time"), 0, "log_id", views=views, carts=carts, touched=F.col("event_time"), session=F.col("session_id"))
    passed = item(later, 2, "log_id", views=-views, carts=-carts, touched=F.col("event_time"))
    opened = item(F.col("from"), 0, "session_id", visits=F.lit(1))
    followed = item(F.col("from"), 3, "session_id", visits=F.lit(1))
    closed = item(F.col("until"), 2, "session_id", visits=F.lit(-1))
    spans = _visit_spans(events, days)
    timeline = (events.select("customer_id", F.inline(F.array(happened, passed)))
                .union(spans.select("customer_id", F.inline(F.array(F.when(F.col("follows"), followed).otherwise(opened), closed))))
                .union(orders.select("customer_id", F.inline(F.array(item(F.col("order_datetime"), 1, "order_id", amount=F.col("order_amount")))))))
    touch = F.when(F.col("touched").isNotNull(), F.struct("customer_id", "touched", "session"))
    counted = with_running(
        timeline, ["customer_id", "at", "step", "key"], {f"n_{x}": F.coalesce(x, F.lit(0)) for x in ("visits", "views", "carts")},
        {"last": F.when(F.col("step") == 0, touch)}, {"first": F.when(F.col("step") == 2, touch)}).where("step = 1")
    own_last = (F.col("last.customer_id") == F.col("customer_id")) & (F.col("last.touched") >= F.col("at") - F.expr(f"interval {days} days"))
    own_first = (F.col("first.customer_id") == F.col("customer_id")) & (F.col("first.touched") <= F.col("at"))
    return counted.select(
        F.col("key").alias("order_id"), "customer_id", F.col("at").alias("order_datetime"), F.col("amount").alias("order_amount"),
        F.col("n_visits").alias("visits"), F.col("n_views").alias("views"), F.col("n_carts").alias("carts"),
        F.when(own_first, F.col("first.touched")).alias("first_touch"), F.when(own_last, F.col("last.touched")).alias("last_touch"),
        F.when(own_last, F.col("last.session")).alias("last_session_id"))


def session_duration_profile(net: DataFrame, web_logs: DataFrame, clock_start: str = CLOCK_START) -> DataFrame:
    """Per channel of the visitor's first order: sessions, events per session and session minutes."""
    good = F.when(F.col("event_time") >= ts_literal(clock_start), F.col("event_time"))
    sessions = (web_logs.select("log_id", "session_id", "customer_id", "event_time").dropDuplicates(["log_id"])
                .groupBy("session_id").agg(F.count(F.lit(1)).alias("events"), F.min("customer_id").alias("customer_id"),
                                           (F.timestamp_diff("MICROSECOND", F.min(good), F.max(good)) / 60e6).alias("minutes")))
    first = net.groupBy("customer_id").agg(F.min_by("channel", F.struct("order_datetime", "order_id")).alias("channel"))
    placed = sessions.join(first, "customer_id", "left").select("channel", "events", "minutes").checkpoint()
    quantiles = exact_quantiles_by(placed, "channel", "minutes", {"median_minutes": 0.5, "p90_minutes": 0.9})
    totals = placed.groupBy("channel").agg(F.count(F.lit(1)).alias("sessions"), F.avg("events").alias("mean_events"),
                                           F.avg("minutes").alias("mean_minutes"))
    return (totals.join(quantiles.withColumnRenamed("channel", "_c"), F.col("channel").eqNullSafe(F.col("_c")), "left")
            .select("channel", "sessions", "mean_events", "mean_minutes", "median_minutes", "p90_minutes"))


def cart_reminders(net: DataFrame, web_logs: DataFrame, catalogue: DataFrame, start: str = PERIOD_START,
                   end: str = PERIOD_END, hours: int = REMINDER_HOURS) -> DataFrame:
    """Products that a customer put in the cart last and did not buy within ``hours``."""
    carts = (web_logs.where((F.col("event_type") == "cart") & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                            & in_period(F.col("event_time"), start, end))
             .groupBy("customer_id", "product_id").agg(F.max("event_time").alias("carted_at"))
             .withColumn("remind_at", F.col("carted_at") + F.expr(f"interval {hours} hours")))
    keys = ["customer_id", "product_id"]
    bought = (net.select(*keys, "order_datetime").join(carts, keys)
              .where(F.col("order_datetime").between(F.col("carted_at"), F.col("remind_at"))).select(*keys).distinct())
    names = catalogue.select("product_id", "product_name", "category").dropDuplicates(["product_id"])
    return (carts.join(bought, keys, "left_anti").join(names, "product_id", "left")
            .select(*keys, "carted_at", "remind_at", "product_name", "category"))


def named_visitors(web_logs: DataFrame) -> DataFrame:
    """Every event once, with the customer that the other events of its session name.

    A session that names several customers names nobody.
    """
    events = web_logs.dropDuplicates(["log_id"])
    known = events.groupBy("session_id").agg(F.min("customer_id").alias("_low"), F.max("customer_id").alias("_high"))
    known = stored_facts(known.where("_low = _high").select("session_id", F.col("_low").alias("_name")), "session_customers")
    return events.join(known, "session_id", "left").select(
        "log_id", F.coalesce("customer_id", "_name").alias("customer_id"),
        (F.col("customer_id").isNull() & F.col("_name").isNotNull()).alias("recovered"),
        "event_time", "event_type", "product_id", "session_id")


def anonymous_shares(named: DataFrame) -> DataFrame:
    """Share of events without a customer, before and after sessions named them."""
    nameless = F.col("customer_id").isNull()
    return named.agg(F.avg((nameless | F.col("recovered")).cast("int")).alias("before"), F.avg(nameless.cast("int")).alias("after"))


def view_conversion(net: DataFrame, web_logs: DataFrame, catalogue: DataFrame, start: str = PERIOD_START,
                    end: str = "2024-06-24 00:00:00", days: int = JOURNEY_DAYS) -> DataFrame:
    """Per product: customers who viewed it, and those of them who ordered it within ``days`` of a view.

    An order needs only the last view before it, which one pass over views and
    orders in time order finds without pairing them.
    """
    views = (web_logs.where((F.col("event_type") == "view") & F.col("product_id").isNotNull() & in_period(F.col("event_time"), start, end))
             .select("log_id", "customer_id", "product_id", "event_time").dropDuplicates(["log_id"]))
    seen = views.where("customer_id is not null").select("customer_id", "product_id", F.col("event_time").alias("at"), F.lit(0).alias("step"))
    bought = net.select("customer_id", "product_id", F.col("order_datetime").alias("at"), F.lit(1).alias("step"))
    keys = ["customer_id", "product_id"]
    steps = with_running(seen.union(bought).distinct(), [*keys, "at", "step"], {}, {"last": F.when(F.col("step") == 0, F.struct(*keys, "at"))}, {})
    own = (F.struct(*keys) == F.struct("last.customer_id", "last.product_id")) & (F.col("at") <= F.col("last.at") + F.expr(f"interval {days} days"))
    pairs = steps.groupBy(*keys).agg(F.bool_or(F.col("step") == 0).alias("viewed"), F.bool_or((F.col("step") == 1) & own).alias("ordered"))
    people = pairs.where("viewed").groupBy("product_id").agg(F.count(F.lit(1)).alias("viewers"), F.count_if("ordered").alias("buyers"))
    anonymous = views.groupBy("product_id").agg(F.count_if(F.col("customer_id").isNull()).alias("anonymous_views"))
    names = catalogue.select("product_id", "product_name", "category").dropDuplicates(["product_id"])
    rows = (anonymous.join(people, "product_id", "left").join(names, "product_id", "left")
            .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("viewers", "buyers")}))
    ratio = F.try_divide(F.sum("buyers").cast("double"), F.sum("viewers").cast("double"))
    whole = rows.where("category is not null").groupBy("category").agg(ratio.alias("category_conversion"))
    return rows.join(whole, "category", "left").select(
        "product_id", "product_name", "category", "viewers", "buyers",
        F.try_divide(F.col("buyers").cast("double"), F.col("viewers").cast("double")).alias("conversion"),
        "category_conversion", "anonymous_views")


def reminder_test_groups(reminders: DataFrame, segments: DataFrame, seed: int = 42) -> DataFrame:
    """Draw half of each segment's customers with a reminder as the group that gets it.

    The order within a segment is that of a hash of seed and customer, so it is
    random but the same for the same seed; every second customer is a control.
    """
    due = reminders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    due = due.join(segments.select("customer_id", "segment"), "customer_id", "left").select(
        "customer_id", F.coalesce("segment", F.lit("unknown")).alias("segment"), "products",
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id").cast("string"))).alias("draw"))
    placed = with_position(due, [F.col("segment"), F.col("draw"), F.col("customer_id")])
    firsts = placed.groupBy("segment").agg(F.min("position").alias("first"))  # a row per segment
    return placed.join(F.broadcast(firsts), "segment").select(
        "customer_id", "segment", "products", F.when((F.col("position") - F.col("first")) % 2 == 0, "remind").otherwise("control").alias("test_group"))
