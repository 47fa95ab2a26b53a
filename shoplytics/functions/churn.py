"""Column functions for churn labels, risk tiers and scoring requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Low-engagement rule: fewer views than this, or a cart-add ratio below this.
MIN_VIEWS = 10
MIN_CART_RATIO = 0.2

# Risk tiers by class-1 probability: at least HIGH is High, at least MEDIUM is
# Medium, anything lower is Low.
HIGH_RISK = 0.8
MEDIUM_RISK = 0.5


def label_no_purchase(num_purchases: Column) -> Column:
    """Churned (1) when a window has no purchase, else 0."""
    return F.when(num_purchases > 0, F.lit(0)).otherwise(F.lit(1))


def label_low_engagement(num_views: Column, num_cart_adds: Column,
                         min_views: int = MIN_VIEWS, min_ratio: float = MIN_CART_RATIO) -> Column:
    """Churn (1) when views < min_views or cart_adds / (views + 1) < min_ratio.

    Real division; null when either count is null.
    """
    ratio = num_cart_adds.cast("double") / (num_views.cast("double") + F.lit(1.0))
    rule = F.when((num_views < min_views) | (ratio < min_ratio), F.lit(1)).otherwise(F.lit(0))
    return F.when(num_views.isNotNull() & num_cart_adds.isNotNull(), rule)


def risk_level(probability: Column, high: float = HIGH_RISK, medium: float = MEDIUM_RISK) -> Column:
    """'High', 'Medium' or 'Low' from the unrounded probability; null stays null."""
    return (F.when(probability >= high, F.lit("High"))
            .when(probability >= medium, F.lit("Medium"))
            .when(probability.isNotNull(), F.lit("Low")))


def round_probability(probability: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even."""
    return F.bround(probability, places)


# --- scoring requests -------------------------------------------------------

# A string field's accepted form: optional sign and decimal digits, outer white space allowed.
_PADDED_DIGITS = r"^\s*[+-]?[0-9]+\s*\z"
_WHOLE_NUMBER = r"^-?[0-9]+(?:\.0*)?\z"
_LONG_MIN, _LONG_LIMIT = -9.223372036854775808e18, 9.223372036854775808e18


def request_object(body: Column) -> Column:
    """The body as a variant if it is exactly one JSON object, else null.

    The parser ignores text after a complete value. So the body is parsed as
    the first element of an array whose second and last is the body's own
    digest, which is only found there if nothing follows the object.
    """
    mark = F.md5(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    first = F.try_variant_get(pair, "$[0]", "variant")
    alone = (F.try_variant_get(pair, "$[1]", "string") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def integral_feature(request: Column, name: str) -> Column:
    """The 64-bit integer a request's field holds, or null when it is not integral.

    Accepted: JSON integers, numbers with a zero fraction (12.0) and strings
    of an optional sign and decimal digits with outer white space. Booleans,
    fractions, other strings and values beyond 64 bits give null.
    """
    field = F.try_variant_get(request, f"$.{name}", "variant")
    kind, text = F.schema_of_variant(field), F.try_variant_get(field, "$", "string")
    number = text.try_cast("double")
    in_range = (number == F.floor(number)) & (number >= _LONG_MIN) & (number < _LONG_LIMIT)
    return (F.when((kind == "STRING") & text.rlike(_PADDED_DIGITS), F.trim(F.regexp_replace(text, r"\s", "")).try_cast("bigint"))
            .when((kind == "BIGINT") | (kind.startswith("DECIMAL") & text.rlike(_WHOLE_NUMBER)),
                  F.substring_index(text, ".", 1).try_cast("bigint"))
            .when((kind == "DOUBLE") & in_range, number.cast("bigint")))
