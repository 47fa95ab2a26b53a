"""Validating scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.churn import integral_feature, request_object
from shoplytics.schema import FEATURES


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Check each request body for three integral features.

    Adds ``valid``, ``reason`` (``not_object`` or the first failing feature,
    null when valid) and the parsed 64-bit features, which are null unless
    the request is valid. Other fields in the body are ignored.
    """
    # Emitted through a generator so that later filters stay above the parse.
    parsed = requests.select("*", F.inline(F.array(F.struct(request_object(F.col(body)).alias("_request")))))
    staged = parsed.withColumns({f"_{name}": integral_feature(F.col("_request"), name) for name in FEATURES})
    reason = F.when(F.col("_request").isNull(), F.lit("not_object"))
    for name in FEATURES:
        reason = reason.when(F.col(f"_{name}").isNull(), F.lit(name))
    checked = staged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return (checked.withColumns({n: F.when(F.col("valid"), F.col(f"_{n}")) for n in FEATURES})
            .drop("_request", *[f"_{n}" for n in FEATURES]))
