"""Clickstream analytics on Spark.

Decodes raw shop events from a topic or a table, keeps product leaderboards,
per-minute event trends and distinct-user funnels, turns funnel history into
churn features, and trains, evaluates and applies a churn classifier. Every
step is a DataFrame function, so the same logic runs as a batch job over a
table and as a Structured Streaming query over a topic.

Layout:

- ``functions``: column expressions (payload decoding, time parsing, type
  normalization, labels, risk tiers).
- ``operators``: DataFrame to DataFrame steps (aggregates, history
  reduction, features, ranking, the churn model).
- ``sources``: table and stream readers, and idempotent sinks.
- ``streaming``: long-running Structured Streaming jobs.
- ``plans``: the named analytics queries, each a function of
  ``(spark, folder)`` returning a DataFrame.
"""

__version__ = "0.1.0"
