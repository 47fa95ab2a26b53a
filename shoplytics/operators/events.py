"""Decoding raw messages and checking their quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.events import (
    event_type_field,
    id_field,
    normalize_event_type,
    parse_event_payload,
    parse_event_time,
    seconds_between,
    utc_hour_start,
)

EVENT_FIELDS = ("user_id", "product_id", "event_type", "event_time")


def decode_events(messages: DataFrame, keep: tuple[str, ...] = (),
                  fields: tuple[str, ...] = EVENT_FIELDS, with_reason: bool = False) -> DataFrame:
    """Parse every message into typed event fields, one row per message.

    Repeats are kept and undecodable messages become rows of nulls. ``keep``
    names message columns (such as ``partition`` and ``offset``) to carry
    along; ``fields`` picks the decoded fields a caller needs, so the JSON
    reader converts only those and the time text is parsed only when
    ``event_time`` is asked for. ``with_reason`` adds a column ``reason``: the
    first reason why the message is invalid (see :func:`invalid_messages`),
    null if it is valid.

    The payload is decoded exactly once per message. The decoded fields are
    emitted through a one-row generator (``inline``): a later filter on a
    decoded field, such as dropping rows without an event time, then stays
    above the decoding instead of being pushed below it, where the optimizer
    would inline the JSON parse once per reference.
    """
    payload = tuple("timestamp" if name == "event_time" else name for name in fields)
    event = [_decoded(name).alias(name) for name in fields]
    if not with_reason:
        parsed = messages.select(*keep, parse_event_payload(F.col("value"), payload).alias("_event"))
        return parsed.select(*keep, F.inline(F.array(F.struct(*event))))
    parsed = messages.select(*keep, F.col("value").isNull().alias("_null_value"),
                             parse_event_payload(F.col("value"), payload).alias("_event"))
    unusable = (F.when(F.col("_null_value"), F.lit("null_value"))
                .when(F.col("_event").isNull() | F.col("_event.malformed").isNotNull(), F.lit("not_object")))
    decoded = parsed.select(*keep, F.inline(F.array(F.struct(*event, unusable.alias("_unusable")))))
    missing = [F.when(F.col(name).isNull(), F.lit(name)) for name in fields]
    return decoded.select(*keep, *fields, F.coalesce("_unusable", *missing).alias("reason"))


def _decoded(name: str) -> Column:
    """One field of the parsed payload ``_event`` in its own type."""
    if name == "event_time":
        return parse_event_time(F.col("_event.timestamp"))
    return (event_type_field if name == "event_type" else id_field)(F.col(f"_event.{name}"))


def decode_raw_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse messages into the four payload fields as sent, time left as text."""
    parsed = messages.select(*keep, parse_event_payload(F.col("value")).alias("_event"))
    return parsed.select(*keep, *(_decoded(name).alias(name) for name in EVENT_FIELDS[:3]), "_event.timestamp")


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Messages that lack a usable payload or field, with the first reason.

    Reasons, in the order they are tested: ``null_value``, ``not_object``,
    then the first of ``user_id``, ``product_id``, ``event_type``,
    ``event_time`` that decodes to null. Unknown or oddly spelled event types
    are valid. Valid messages give no row; repeats are kept. Messages that
    :func:`decode_events` has decoded already, with their position and reason,
    aren't decoded again.
    """
    if "value" in messages.columns:
        messages = decode_events(messages, keep=("partition", "offset"), with_reason=True)
    return messages.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def event_type_audit(events: DataFrame) -> DataFrame:
    """Every raw event-type spelling, its normalized form and its message count."""
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("messages"))
            .select("event_type", normalize_event_type(F.col("event_type")).alias("normalized"),
                    "messages"))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads stored more than once, compared byte for byte.

    ``copies`` counts rows, ``positions`` distinct (topic, partition, offset).
    Both steps aggregate before they shuffle, so a payload repeated very often
    moves one partial row per task.
    """
    per_position = (messages.where(F.col("value").isNotNull())
                    .groupBy("value", "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n")))
    return (per_position.groupBy("value")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("positions"))
            .where(F.col("copies") >= 2))


def distinct_payloads(messages: DataFrame) -> DataFrame:
    """Each distinct non-null payload once, as a ``value`` column."""
    return messages.where(F.col("value").isNotNull()).select("value").distinct()


def lateness_profile(messages: DataFrame) -> DataFrame:
    """How far event times trail the broker record time, per UTC record hour.

    ``delay`` is record time minus event time in seconds, negative when the
    event claims a later time.
    """
    events = decode_events(messages, keep=("timestamp",), fields=("event_time",))
    delay = seconds_between(F.col("event_time"), F.col("timestamp"))
    timed = (events.where(F.col("event_time").isNotNull())
             .select(utc_hour_start(F.col("timestamp")).alias("hour_start"), delay.alias("delay")))
    return timed.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("delay") > 60, True)).alias("late_1m"),
        F.count(F.when(F.col("delay") > 3600, True)).alias("late_1h"),
        F.count(F.when(F.col("delay") < 0, True)).alias("ahead"),
        F.max("delay").alias("max_delay_seconds"),
        F.min("delay").alias("min_delay_seconds"),
    )
