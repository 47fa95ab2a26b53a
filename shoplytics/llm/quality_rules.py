"""Quality rules whose cutoffs are certified on labelled documents.

Every rule is a share between 0 and 1 that is high in bad text. A cutoff may
reject a few good documents too; how many, in each language, is bounded on
labelled good documents by exact binomial tests, corrected for the number of
tests. A language with too few labelled documents gets no cutoff for a rule.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.common import SPACES, stored

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STEPS = 100  # cutoffs are multiples of 1 / STEPS

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Rule: what is divided by what.
RULES = {
    "symbols": "n_symbols, word_chars",
    "capitals": "n_capitals, word_chars",
    "dup_lines": "n_dup_lines, n_lines",
    "repeat_words": "n_repeat_words, n_words",
}


def apply_quality_rules(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                        error_rate: float = 0.05) -> DataFrame:
    """``doc_id``, the text counts, ``base_failed`` and ``kept`` for each row of ``docs(doc_id, text, lang)``.

    ``labels(doc_id, quality)`` marks some documents good (1) or bad (0). With
    probability ``1 - error_rate``, the rules together reject at most
    ``max_false_rejection`` of the good documents that pass the base checks,
    in every language. ``kept`` is false where a base check or a rule fails.
    Null and empty texts have zero counts and fail the base check on length;
    a null language is a stratum of its own; null labels are ignored; other
    columns are left out.
    """
    counted = stored(measure(docs), "quality-counts")
    cutoffs = certified_cutoffs(counted, labels, max_false_rejection, error_rate)
    broken = F.lit(False)
    for rule in RULES:
        broken = broken | F.coalesce(F.col(rule) > F.col(f"cutoff_{rule}"), F.lit(False))
    judged = counted.join(cutoffs, counted.lang.eqNullSafe(cutoffs.stratum), "left")
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~broken).alias("kept"))


def measure(docs: DataFrame) -> DataFrame:
    """Text counts, the base verdict and each rule's step (its share in hundredths, rounded up)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    without = lambda letters: F.char_length(text) - F.char_length(F.translate(text, letters, ""))
    split = docs.select(
        "doc_id", "lang", words.alias("words"), lines.alias("lines"),
        (F.char_length(text) - without(SPACES)).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"), without(CAPITALS).alias("n_capitals"))
    windows = split.select(
        "doc_id", "lang", "word_chars", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _sorted_windows(F.col("words")).alias("windows"))
    counted = windows.withColumn("n_repeat_words", _repeated_words(F.col("windows"))).drop("windows")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    steps = {rule: F.coalesce(F.ceil(F.expr(f"try_divide({share})") * STEPS), F.lit(0)).cast("int") for rule, share in RULES.items()}
    return counted.withColumn("base_failed", failed).withColumns(steps)


def _sorted_windows(words: Column) -> Column:
    """(hash, first word's place) of every three-word window, ordered by hash."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                                i.alias("place"))
    return F.sort_array(F.transform(starts, window))


def _repeated_words(windows: Column) -> Column:
    """Number of words inside windows that occur at least twice."""
    same = lambda w, i: F.coalesce(w["hash"] == F.get(windows, i)["hash"], F.lit(False))
    repeated = F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1))
    places = F.sort_array(F.transform(repeated, lambda w: w["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    add = lambda so_far, place: F.struct((so_far["words"] + F.least(F.lit(3), place - so_far["last"])).alias("words"),
                                         place.alias("last"))
    return F.aggregate(places, start, add)["words"].cast("long")


def certified_cutoffs(counted: DataFrame, labels: DataFrame, max_false_rejection: float,
                      error_rate: float) -> DataFrame:
    """One row for each language: the step above which each rule rejects, null for a rule never used.

    A cutoff is certified when a binomial test refutes, at the corrected
    level, that it rejects more than the rule's part of
    ``max_false_rejection``. Cutoffs of one rule are nested, so testing them
    from the mildest on needs no correction among them; languages and rules
    are corrected for by their number. Of the certified cutoffs, the one with
    the largest lead of rejected bad over rejected good documents (in shares)
    is taken, the mildest if several lead alike.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    steps = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("step")) for r in RULES)))
    good, bad = F.sum(F.col("quality")), F.sum(1 - F.col("quality"))
    tally = stored(counted.where("not base_failed").join(known, "doc_id")
                   .select(F.col("lang").alias("stratum"), "quality", steps.alias("at"))
                   .select("stratum", "quality", "at.*").groupBy("stratum", "rule", "step").agg(good.alias("good"), bad.alias("bad")), "quality-tally")
    group = Window.partitionBy("stratum", "rule")
    above = group.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    risk = max_false_rejection / len(RULES)
    tested = tally.select(
        "stratum", "rule", "step", F.sum("good").over(group).alias("n_good"), F.sum("bad").over(group).alias("n_bad"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_lost"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_caught"))
    tests = tally.select("stratum").distinct().count() * len(RULES)
    lead = F.coalesce(F.try_divide("bad_caught", "n_bad"), F.lit(0.0)) - F.try_divide("good_lost", "n_good")
    certified = tested.where(
        binomial_cdf(F.col("good_lost"), F.col("n_good"), risk) <= error_rate / max(tests, 1)
    ).withColumn("lead", lead).where("lead > 0")
    return stored(certified.groupBy("stratum").pivot("rule", list(RULES)).agg(F.max_by("step", F.struct("lead", "step")))
                  .withColumnsRenamed({rule: f"cutoff_{rule}" for rule in RULES}), "cutoffs")


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p); 1 where k >= n * p, which no test here needs apart.

    Adds the terms from k downwards, each from the one before. Ten standard
    deviations below k they no longer change a double.
    """
    k, n = k.cast("double"), n.cast("double")
    largest = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p)) + 10).cast("int")
    start = F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term"))

    def add(so_far: Column, j: Column) -> Column:
        term = so_far["term"] * (k - j + 1) * (1 - p) / ((n - k + j) * p)
        return F.struct((so_far["sum"] + term).alias("sum"), term.alias("term"))

    steps = F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>"))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(largest * F.aggregate(steps, start, add)["sum"])


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, taken eight places further on, where it is exact to ten digits."""
    x = n + 9
    series = ((x - 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5)))
    for i in range(1, 9):
        series = series - F.ln(n + i)
    return series
