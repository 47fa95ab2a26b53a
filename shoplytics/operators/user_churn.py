"""What was known of each user at a moment of the event log, and whether the user bought in the day after it.

Moments lie a quarter of a day apart, counted back from the end of the log. A
user's events are summed once for each quarter, and a moment only adds up the
quarters before it (what was known) and after it (what came of it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.events import normalize_event_type
from shoplytics.schema import STAGE_FEATURES

QUARTER = 6 * 3600 * 1_000_000  # microseconds
DAY = 4  # quarters
USER_FEATURES = (*STAGE_FEATURES.values(), "num_others", "active_quarters", "hours_idle")


def user_quarters(events: DataFrame, now: int) -> DataFrame:
    """Each user's events per quarter of a day before ``now`` (in microseconds since 1970).

    ``events`` have ``user_id``, ``event_type`` and ``timestamp``; quarter 0
    ends with ``now``. Events without a user are left out.
    """
    age, stage = F.lit(now) - F.unix_micros("timestamp"), normalize_event_type(F.col("event_type"))
    counts = {feature: F.count_if(stage == name) for name, feature in STAGE_FEATURES.items()}
    counts["num_others"] = F.count_if(stage.isNull() | ~stage.isin(*STAGE_FEATURES))
    return (events.where("user_id IS NOT NULL")
            .groupBy("user_id", F.floor(age / QUARTER).cast("int").alias("quarter"))
            .agg(*(count.alias(feature) for feature, count in counts.items()), F.min(age).alias("age")))


def users_at_moments(quarters: DataFrame, first: int, last: int) -> DataFrame:
    """A row for each user and moment with an event in the day up to it: ``user_id, moment``, features and ``churned``.

    Moment m lies m quarters before the end of the log; those from ``first`` to
    ``last`` are given. ``churned`` is 1 if no purchase follows within a day,
    which the log only shows from moment 4 on.
    """
    moments = F.sequence(F.greatest(F.col("quarter") - DAY + 1, F.lit(first)), F.least(F.col("quarter") + DAY, F.lit(last)))
    in_reach = (F.col("quarter") + DAY >= first) & (F.col("quarter") - DAY < last)
    seen = quarters.where(in_reach).select("*", F.explode(moments).alias("moment"))
    before = F.col("quarter") >= F.col("moment")
    total = lambda feature: F.coalesce(F.sum(F.when(before, F.col(feature))), F.lit(0)).alias(feature)
    idle = (F.min(F.when(before, F.col("age"))) - F.col("moment") * F.lit(QUARTER)) / (3600 * 1_000_000)
    bought_after = F.coalesce(F.sum(F.when(~before, F.col("num_purchases"))), F.lit(0)) > 0
    return (seen.groupBy("user_id", "moment")
            .agg(*map(total, USER_FEATURES[:-2]), F.count_if(before).alias("active_quarters"), idle.alias("hours_idle"),
                 (~bought_after).cast("int").alias("churned"))
            .where("active_quarters > 0"))
