"""Named analytics queries, each a function of ``(spark, folder)``."""
