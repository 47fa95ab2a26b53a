"""Event KPIs: counts, trends and distinct-user funnels.

All aggregates are plain ``groupBy`` plans: Spark aggregates map-side before
the shuffle, so a hot product or user costs one partial row per task. Distinct
counts are computed by first reducing to distinct keys, which keeps every
shuffle keyed on something spread across many values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.events import normalize_event_type, seconds_between, utc_day, utc_hour_start
from shoplytics.schema import STAGE_FEATURES, STAGES, WINDOW_WIDTH

# Relative standard error of the distinct-user sketch.
SKETCH_RSD = 0.05


def time_window(events: DataFrame, width: str = WINDOW_WIDTH, time_column: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling event-time window.

    Windows are ``[start, end)`` and aligned to the epoch (so to the UTC
    minute). Rows with a null time are dropped: they belong to no window.
    """
    w = F.window(time_column, width)
    return (events.where(F.col(time_column).isNotNull())
            .withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def product_event_counts(events: DataFrame) -> DataFrame:
    """Events per (product_id, raw event_type); nulls are ordinary key values."""
    return events.groupBy("product_id", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def event_trends(events: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Events per event-time window and raw event type; empty windows give no row."""
    return (time_window(events, width)
            .groupBy("window_start", "window_end", "event_type")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("event_type", "count", "window_start", "window_end"))


def funnel_summary(events: DataFrame, width: str = WINDOW_WIDTH, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct non-null users per window and raw event type.

    A HyperLogLog++ sketch per group: fixed memory per group however many
    users it sees, and mergeable across tasks and micro-batches.
    """
    return (time_window(events, width)
            .groupBy("window_start", "window_end", "event_type")
            .agg(F.approx_count_distinct("user_id", rsd).alias("unique_users")))


def distinct_users(events: DataFrame, keys: list[str], user: str = "user_id") -> DataFrame:
    """Exact distinct non-null users per key group, 0 for groups of null users.

    Reduces to distinct (keys, user) first, then counts; both steps aggregate
    map-side, so no task ever holds a whole hot group.
    """
    pairs = events.select(*keys, user).distinct()
    return pairs.groupBy(*keys).agg(F.count(user).alias("unique_users"))


def funnel_summary_exact(events: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Exact distinct non-null users per window and raw event type."""
    windowed = time_window(events, width)
    return distinct_users(windowed, ["window_start", "window_end", "event_type"])


def stage_pivot(long: DataFrame, keys: list[str], value: str, stage_column: str = "stage",
                stages: tuple[str, ...] = STAGES, names: dict[str, str] | None = None,
                fill: int | float = 0) -> DataFrame:
    """One row per key with one column per funnel stage.

    Conditional aggregates over an explicit stage list: a static schema, no
    extra job to discover values, and stages missing from a group get ``fill``.
    Other stage values are ignored but still make their group's row exist.
    """
    names = names or STAGE_FEATURES
    return long.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col(stage_column) == s, F.col(value))), F.lit(fill)).alias(names[s])
        for s in stages
    ])


def funnel_conversion_rates(events: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Distinct users per stage and window, with stage-to-stage ratios.

    Only normalized click, add_to_cart and purchase events count. Stages are
    independent, so a ratio can exceed 1; it is null when its divisor is 0.
    """
    staged = (time_window(events, width)
              .withColumn("stage", normalize_event_type(F.col("event_type")))
              .where(F.col("stage").isin(*STAGES)))
    per_stage = distinct_users(staged, ["window_start", "window_end", "stage"])
    names = {"click": "clickers", "add_to_cart": "carters", "purchase": "buyers"}
    wide = stage_pivot(per_stage, ["window_start", "window_end"], "unique_users", names=names)
    return wide.select(
        "window_start", "window_end",
        *[F.col(n).cast("bigint").alias(n) for n in ("clickers", "carters", "buyers")],
        ratio(F.col("carters"), F.col("clickers")).alias("cart_rate"),
        ratio(F.col("buyers"), F.col("carters")).alias("purchase_rate"),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def product_funnel_counts(events: DataFrame) -> DataFrame:
    """Per product: funnel events and distinct users at each stage, whole log."""
    staged = (events.withColumn("stage", normalize_event_type(F.col("event_type")))
              .where(F.col("product_id").isNotNull() & F.col("stage").isin(*STAGES)))
    # Events per (product, stage, user), then per product: every step is
    # pre-aggregated, so a product in a tenth of all events is no hot spot.
    per_user = staged.groupBy("product_id", "stage", "user_id").agg(F.count(F.lit(1)).alias("n"))
    names = {"click": "clickers", "add_to_cart": "carters", "purchase": "buyers"}
    return per_user.groupBy("product_id").agg(
        F.sum("n").alias("events"),
        *[F.count(F.when(F.col("stage") == s, F.col("user_id"))).alias(names[s]) for s in STAGES],
    )


def daily_event_summary(events: DataFrame) -> DataFrame:
    """Per UTC day and raw event type: events, distinct users, distinct products."""
    # One scan: rows are first reduced to distinct (day, type, user, product)
    # with their event counts, then both distinct counts share one aggregate.
    dated = (events.where(F.col("event_time").isNotNull())
             .groupBy(utc_day(F.col("event_time")).alias("day"), "event_type", "user_id", "product_id")
             .agg(F.count(F.lit(1)).alias("n")))
    return dated.groupBy("day", "event_type").agg(
        F.sum("n").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
    )


def daily_active_users_approx(events: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct users per UTC day and raw event type."""
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(utc_day(F.col("event_time")).alias("day"), "event_type")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def hourly_product_leaderboard(events: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC hour, the ``top`` most-clicked products (ties: lower id first).

    The rank filter lets Spark keep only the leading rows of each hour before
    the window shuffle (a partial group limit).
    """
    clicks = (events.where(F.col("event_time").isNotNull() & F.col("product_id").isNotNull()
                           & (normalize_event_type(F.col("event_type")) == "click"))
              .groupBy(utc_hour_start(F.col("event_time")).alias("hour_start"), "product_id")
              .agg(F.count(F.lit(1)).alias("clicks")))
    order = Window.partitionBy("hour_start").orderBy(F.col("clicks").desc(), F.col("product_id").asc())
    return (clicks.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= top)
            .select("hour_start", "position", "product_id", "clicks"))


def product_conversion_rates(events: DataFrame) -> DataFrame:
    """Per product: distinct clickers, carters and buyers and the ratios between them.

    ``cart_rate`` = carters / clickers and ``purchase_rate`` = buyers /
    carters, null when the divisor is 0; stages are independent, so a ratio
    can exceed 1.
    """
    counts = product_funnel_counts(events)
    return counts.select(
        "product_id", "clickers", "carters", "buyers",
        ratio(F.col("carters"), F.col("clickers")).alias("cart_rate"),
        ratio(F.col("buyers"), F.col("carters")).alias("purchase_rate"),
    )


def late_arrivals_per_window(events: DataFrame, allowed_lateness_seconds: int = 120,
                             width: str = WINDOW_WIDTH) -> DataFrame:
    """Per event-time window: events, and those recorded after the window end plus a lateness allowance.

    ``events`` carries the broker record time as ``timestamp``. The late
    share shows what a watermark of that allowance would leave out of each
    window, to choose the allowance.
    """
    windowed = time_window(events, width)
    cutoff = F.col("window_end") + F.make_dt_interval(secs=F.lit(allowed_lateness_seconds))
    return windowed.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("timestamp") > cutoff, True)).alias("late_events"),
    ).withColumn("late_share", F.col("late_events") / F.col("events"))


def product_trends(events: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Events per known product, event-time window and normalized event type."""
    typed = events.where(F.col("product_id").isNotNull()).withColumn(
        "event_type", normalize_event_type(F.col("event_type")))
    return (time_window(typed, width).groupBy("product_id", "window_start", "window_end", "event_type")
            .agg(F.count(F.lit(1)).alias("count")))


def stage_latency(events: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Per user and window with a click: seconds from the first click to the next cart add and purchase.

    Later stages count from the first click on; null where there is none.
    The first click and the stages after it need the same grouping, so all
    of it takes one shuffle.
    """
    staged = time_window(events.where(F.col("user_id").isNotNull()), width).withColumn(
        "event_type", normalize_event_type(F.col("event_type")))
    group = ["user_id", "window_start", "window_end"]
    at = lambda stage: F.when(F.col("event_type") == stage, F.col("event_time"))
    clicked = staged.withColumn("first_click", F.min(at("click")).over(Window.partitionBy(*group)))
    return (clicked.where(F.col("event_time") >= F.col("first_click")).groupBy(*group, "first_click")
            .agg(F.min(at("add_to_cart")).alias("cart"), F.min(at("purchase")).alias("purchase"))
            .select(*group, "first_click", seconds_between(F.col("first_click"), F.col("cart")).alias("seconds_to_cart"),
                    seconds_between(F.col("first_click"), F.col("purchase")).alias("seconds_to_purchase")))


def user_sketches(events: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """A mergeable sketch ``users`` of the distinct users per window and normalized event type."""
    typed = events.withColumn("event_type", normalize_event_type(F.col("event_type")))
    return (time_window(typed, width).groupBy("window_start", "window_end", "event_type")
            .agg(F.hll_sketch_agg("user_id").alias("users")))


def rolling_users(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """Per hour and type with an event: its users, and those of the ``hours`` hours up to its end, from :func:`user_sketches`."""
    hourly = (sketches.groupBy((F.floor(F.unix_seconds("window_start") / 3600)).alias("hour"), "event_type")
              .agg(F.hll_union_agg("users").alias("users")))
    # Each hour's one sketch counts towards the hours after it; only those with events of their own stay.
    spread = hourly.select(F.explode(F.sequence("hour", F.col("hour") + hours - 1)).alias("at"), "hour", "event_type", "users")
    own = F.col("at") == F.col("hour")
    return (spread.groupBy("at", "event_type")
            .agg(F.first(F.when(own, F.hll_sketch_estimate("users")), ignorenulls=True).alias("users_hour"),
                 F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_day"))
            .where("users_hour IS NOT NULL")
            .select(F.timestamp_seconds(F.col("at") * 3600).alias("hour_start"), "event_type", "users_hour", "users_day"))


# Products that a day's summary keeps counts of; with no more different ones, the counts are exact.
PRODUCTS_TRACKED = 100_000


def product_sketches(events: DataFrame, tracked: int = PRODUCTS_TRACKED) -> DataFrame:
    """A mergeable summary ``products`` of the most frequent products per UTC day, which starts at ``window_start``."""
    return (events.where("product_id IS NOT NULL AND event_time IS NOT NULL")
            .groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 86400) * 86400).alias("window_start"))
            .agg(F.call_function("approx_top_k_accumulate", F.col("product_id"), F.lit(tracked)).alias("products")))


def merged_products(column: str, tracked: int = PRODUCTS_TRACKED) -> Column:
    """The summary of several summaries made by :func:`product_sketches`."""
    return F.call_function("approx_top_k_combine", F.col(column), F.lit(tracked))


def rolling_top_products(sketches: DataFrame, days: int = 7, top: int = 10) -> DataFrame:
    """For each day with an event, the ``top`` products of the ``days`` days up to its end, from :func:`product_sketches`."""
    day = utc_day(F.col("window_start"))
    spread = sketches.select(F.explode(F.sequence(day, F.date_add(day, days - 1))).alias("day"), day.alias("own"), "products")
    merged = (spread.groupBy("day").agg(F.max(F.col("own") == F.col("day")).alias("seen"), merged_products("products").alias("products"))
              .where("seen"))
    # One more than asked for is estimated, so that equal counts at the end are told apart by product where they can be.
    best = merged.select("day", F.inline(F.call_function("approx_top_k_estimate", F.col("products"), F.lit(top + 1))))
    order = Window.partitionBy("day").orderBy(F.desc("count"), "item")
    return (best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
            .select("day", "position", F.col("item").alias("product_id"), F.col("count").alias("events")))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that a user has put in the cart and not bought since, with when, and when the user was last seen."""
    known = events.where("user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL")
    stage = normalize_event_type(F.col("event_type"))
    latest = lambda kind: F.max(F.when(stage == kind, F.col("event_time")))
    products = known.groupBy("user_id", "product_id").agg(
        latest("add_to_cart").alias("added_at"), latest("purchase").alias("bought_at"), F.max("event_time").alias("last"))
    seen = products.withColumn("last_seen", F.max("last").over(Window.partitionBy("user_id")))
    return (seen.where("added_at IS NOT NULL AND (bought_at IS NULL OR bought_at < added_at)")
            .select("user_id", "product_id", "added_at", "last_seen"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the users first active on a day, how many are active again each number of days later."""
    active = (events.where("user_id IS NOT NULL AND event_time IS NOT NULL")
              .select("user_id", utc_day(F.col("event_time")).alias("day")).distinct())
    cohorts = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = (cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
              .agg(F.count("*").alias("active_users")))
    # Everyone is active on the first day; there is one row per day and distance.
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "days_later", everyone.alias("cohort_users"), "active_users",
                         (F.col("active_users") / everyone).alias("retention"))
