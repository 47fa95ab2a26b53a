"""Mixing sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.common import stored, word_count

MAX_EPOCHS = 3
SLICE_BITS = 53  # a 63-bit place in the seeded order falls into one of 1,024 slices


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code-point order, null last, take the weights in turn. The
    targets share the total size by weight; a source whose target exceeds
    ``max_epochs`` times its size is clamped there, and what it can't take is
    shared anew among the others, until no target is too large.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary")))
    turn = F.array(*map(F.lit, map(float, weights)))
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(turn, (order - 1) % len(weights))), "sources")  # a row for each source
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0  # size for each unit of weight; rises as clamped sources leave the sharing
    while True:
        clamped = F.col("weight") * level >= cap
        rest = sources.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(clamped, cap)), F.lit(0.0)),
                           F.sum(F.when(~clamped, F.col("weight")))).first()
        raised = rest[0] / rest[1] if rest[1] else level
        if raised <= level:
            break
        level = raised
    return sources.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def mix_plan(sized: DataFrame, seed: int = 17, **options) -> DataFrame:
    """How often to take the documents of each source, from ``sized(doc_id, source, size)``.

    A source is taken ``whole`` times over. The fraction still missing comes
    from documents taken once more: those up to ``last`` in seeded order, whose
    sizes just fit, and the ``filler``, which comes nearest to filling what they
    leave. Only the slice of the order where the fraction ends is sorted.
    """
    same = lambda left, right: F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = stored(source_targets(sized, **options).withColumn("whole", F.floor(epochs).cast("int"))
                     .withColumn("quota", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    placed = sized.groupBy("source", seeded_order(seed).alias("order")).agg(F.sum("size").alias("size"))
    slice_of = F.shiftright("order", SLICE_BITS)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edge = (placed.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("slice_size"))
            .withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0))).alias("s")
            .join(targets.alias("t"), same("s", "t"))
            .where("before <= quota and before + slice_size > quota").select("s.source", "slice", "before", "quota"))
    running = Window.partitionBy("e.source").orderBy("order")
    fitting = (placed.withColumn("slice", slice_of).alias("d")
               .join(edge.alias("e"), same("d", "e") & (F.col("d.slice") == F.col("e.slice")))
               .select("e.*", "order", (F.col("before") + F.sum("size").over(running)).alias("sum"))
               .groupBy("source", "slice", "before", "quota")
               .agg(F.max(F.when(F.col("sum") <= F.col("quota"), F.struct("sum", "order"))).alias("fits")))
    cut = stored(fitting.select(
        "source", F.coalesce("fits.order", F.shiftleft("slice", SLICE_BITS) - 1).alias("last"),
        (F.col("quota") - F.coalesce("fits.sum", "before")).alias("gap")), "mix-cuts")
    miss = F.abs(F.col("size") - F.col("gap"))
    fillers = (placed.alias("d").join(cut.alias("c"), same("d", "c")).where((F.col("order") > F.col("last")) & (miss < F.col("gap")))
               .groupBy("c.source").agg(F.min(F.struct(miss, "order"))["order"].alias("filler")))
    plan = (targets.alias("t").join(cut.alias("c"), same("t", "c"), "left").join(fillers.alias("f"), same("t", "f"), "left")
            .select("t.source", "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last"), "filler"))
    return stored(plan, "mix-plan")  # its known size lets Spark broadcast it instead of moving texts by source


def seeded_order(seed: int) -> Column:
    """A document's place in the seeded order, from its doc_id: a number from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with its source's sizes and ``copies``, how often the mix takes it."""
    plan = plan.withColumnRenamed("source", "plan_source")
    order = seeded_order(seed)
    once_more = (order <= F.col("last")) | order.eqNullSafe(F.col("filler"))
    short = F.col("target") > F.col("whole") * F.col("source_size")  # whole copies alone don't reach the target
    copies = F.col("whole") + (once_more & short).cast("int")
    return (docs.join(plan, docs.source.eqNullSafe(plan.plan_source)).withColumn("copies", copies)
            .drop("plan_source", "whole", "last", "filler"))


def mix_sources(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The rows of ``docs(doc_id, text, source, ...)``, each as often as the mix takes it.

    Sizes are words. Null and empty texts have size 0 and are repeated like
    the rest of their source; a source without words is left out. Rows with
    the same doc_id are taken alike. Columns that carry the names used here
    for sizes and copies are kept apart from them.
    """
    plan = mix_plan(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), seed, **options)
    row = F.struct(*(docs[name] for name in docs.columns)).alias("row")
    taken = with_copies(docs.select("doc_id", "source", row), plan, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
