"""User sessions and product-to-product steps, told apart by gaps in a user's events.

Events are first gathered into half-open slots as long as the largest gap a
session may hold. Within a slot no such gap fits, so only slots need comparing
along a user's timeline, however many events one user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.events import normalize_event_type, seconds_between
from shoplytics.schema import STAGE_FEATURES

MAX_GAP_SECONDS = 1800
TOP_PRODUCTS = 10


def _slot(time: Column, seconds: int) -> Column:
    return F.call_function("div", F.unix_seconds(time) - F.pmod(F.unix_seconds(time), F.lit(seconds)), F.lit(seconds))


def user_sessions(events: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """One row per session: its user, first and last event, stage counts and length in seconds.

    A session ends where the user's next event is more than ``max_gap`` seconds
    away. Events without a user or time are left out; those of other types
    belong to a session but aren't counted.
    """
    stage = normalize_event_type(F.col("event_type"))
    slots = (events.where("user_id IS NOT NULL AND event_time IS NOT NULL")
             .groupBy("user_id", _slot(F.col("event_time"), max_gap).alias("slot"))
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                  *(F.count_if(stage == name).alias(feature) for name, feature in STAGE_FEATURES.items())))
    timeline = Window.partitionBy("user_id").orderBy("slot")
    starts = seconds_between(F.lag("last").over(timeline), F.col("first")) > max_gap
    numbered = slots.withColumn("starts", starts).withColumn("session", F.count_if("starts").over(timeline))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        *(F.sum(feature).alias(feature) for feature in STAGE_FEATURES.values()))
    return sessions.drop("session").withColumn(
        "session_duration", seconds_between(F.col("session_start"), F.col("session_end")))


def next_products(events: DataFrame, top: int = TOP_PRODUCTS, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """For each product, the ``top`` products that users most often turn to next.

    A step joins two neighbouring events of a user, by time and then product,
    if their products differ and at most ``max_gap`` seconds lie between.
    ``share`` is a next product's part of all steps from the product.
    """
    known = (events.where("user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL")
             .select("user_id", _slot(F.col("event_time"), max_gap).alias("slot"),
                     F.struct("event_time", "product_id").alias("here"))
             .repartition("user_id", "slot"))  # one shuffle serves both branches below
    inside = known.select("here", F.lead("here").over(Window.partitionBy("user_id", "slot").orderBy("here")).alias("next"))
    ends = known.groupBy("user_id", "slot").agg(F.min("here").alias("first"), F.max("here").alias("here"))
    across = ends.select("here", F.lead("first").over(Window.partitionBy("user_id").orderBy("slot")).alias("next"))
    steps = (inside.union(across)
             .where((F.col("here.product_id") != F.col("next.product_id"))
                    & (seconds_between(F.col("here.event_time"), F.col("next.event_time")) <= max_gap))
             .groupBy(F.col("here.product_id").alias("product_id"), F.col("next.product_id").alias("next_product_id"))
             .agg(F.count("*").alias("steps")))
    product = Window.partitionBy("product_id")
    ranked = steps.select(
        "product_id", F.row_number().over(product.orderBy(F.desc("steps"), "next_product_id")).alias("position"),
        "next_product_id", "steps", (F.col("steps") / F.sum("steps").over(product)).alias("share"))
    return ranked.where(F.col("position") <= top)
