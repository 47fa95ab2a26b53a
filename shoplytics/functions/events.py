"""Column functions for raw event payloads.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplytics.schema import EVENT_FIELDS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted event-time text: an ISO-8601 date, optionally followed by a time of
# day (T or space separator, seconds optional, up to six fraction digits) and
# an optional Z or numeric offset.
ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)

# Leading or trailing Unicode white space (space, tab, newline, no-break
# space, ideographic space and the other White_Space characters).
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def payload_text(value: Column) -> Column:
    """The message bytes read as UTF-8 text; null if they are not UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_event_payload(value: Column, fields: tuple[str, ...] = EVENT_FIELDS) -> Column:
    """Decode a binary JSON message into a struct of the named payload fields.

    Ids and the event type come as variants, which keep their JSON type, so a
    repeated name takes its last value whatever that is. ``malformed`` is set
    where the value is not UTF-8 text that starts with one complete JSON
    object. Field names are case-sensitive, single quotes are accepted, other
    fields and any text after the object are ignored.
    """
    kinds = {"timestamp": "string"}
    schema = ", ".join(f"{name} {kinds.get(name, 'variant')}" for name in fields)
    return F.from_json(payload_text(value), f"{schema}, malformed string", {"columnNameOfCorruptRecord": "malformed"})


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def id_field(value: Column) -> Column:
    """A variant that holds a JSON integer in 32-bit range; anything else gives null."""
    return F.when(_json_type(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def event_type_field(value: Column) -> Column:
    """A variant that holds a string, verbatim, or a number, as its text; anything else gives null."""
    kind = _json_type(value)
    text = (kind == "STRING") | (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(text, F.try_variant_get(value, "$", "string"))


def parse_event_time(text: Column) -> Column:
    """Parse ISO-8601 event-time text to a UTC timestamp.

    Text with no offset is UTC, and a bare date is midnight UTC. Anything else,
    including epoch numbers, words and empty text, gives null. The result does
    not depend on the session time zone.
    """
    is_date = F.length(text) == 10
    # Once the text has the accepted shape, a zone is a trailing Z or a sign
    # after the date part; plain string tests are enough to find it.
    time_part = F.substring(text, 11, 64)
    zoned = text.endswith("Z") | (F.instr(time_part, "+") > 0) | (F.instr(time_part, "-") > 0)
    with_zone = (F.when(is_date, F.concat(text, F.lit("T00:00:00Z")))
                 .when(zoned, text)
                 .otherwise(F.concat(text, F.lit("Z"))))
    return F.when(text.rlike(ISO_TIME_PATTERN), with_zone.try_cast("timestamp"))


def normalize_event_type(event_type: Column) -> Column:
    """Lower-case and strip outer Unicode white space; null stays null."""
    return F.lower(F.regexp_replace(event_type, OUTER_SPACE_PATTERN, ""))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_whole_days(F.unix_micros(ts)))


def _whole_days(micros: Column) -> Column:
    """Days since the epoch, rounded down, in integer arithmetic."""
    day = F.lit(MICROS_PER_DAY)
    return F.call_function("div", micros - F.pmod(micros, day), day).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def iso_utc_text(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` in UTC.

    Six fraction digits, or none on a whole second, and no offset: the
    producer's time format. Built from epoch arithmetic, so it ignores the
    session time zone.
    """
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(_whole_days(micros))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = F.floor(of_day / MICROS_PER_SECOND)
    fraction = F.pmod(of_day, F.lit(MICROS_PER_SECOND))
    clock = F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600),
                            F.floor(F.pmod(seconds, F.lit(3600)) / 60), F.pmod(seconds, F.lit(60)))
    base = F.concat(day.cast("string"), F.lit("T"), clock)
    return F.when(fraction == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))


def encode_event_json(user_id: Column, product_id: Column, event_type: Column,
                      event_time: Column) -> Column:
    """One event as the producer's UTF-8 JSON text (null fields omitted)."""
    return F.to_json(F.struct(
        user_id.alias("user_id"),
        product_id.alias("product_id"),
        event_type.alias("event_type"),
        iso_utc_text(event_time).alias("timestamp"),
    ))
