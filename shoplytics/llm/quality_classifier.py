"""A text quality classifier learned from trusted positives and unlabelled text.

Good documents are known from labels, everything else is unlabelled: a mix of
good and bad. The non-negative positive-unlabelled risk needs only these two
and the share of good documents, the class prior, which is estimated too. The model is a logistic
regression on a text's byte profile and repetition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.common import stored

MAX_SAMPLE = 20_000  # documents of each kind that the model is fitted on
DECAY = 0.03  # keeps a model of few documents from leaning on chance; chosen by cross-validation on documents learned from
LAST_STEPS = 12  # of the descent, each over all unlabelled documents
ACCEPTED = 0.3  # from this score on, a document counts as good
BYTE_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:?", "shouts": b"!",
    "pipes": b"|", "stars": b"*", "hashes": b"#", "dollars": b"$", "percents": b"%", "ampersands": b"&",
    "brackets": b"<>{}[]()=\\/_~^", "spaces": b" ", "line_ends": b"\n",
}
GROUP_OF_BYTE = np.zeros((256, len(BYTE_GROUPS)))
for _i, _letters in enumerate(BYTE_GROUPS.values()):
    GROUP_OF_BYTE[list(_letters), _i] = 1


def text_features(text: bytes | None) -> list[float]:
    """Shares of byte groups, and how much of the words, neighbours and lines is repeated; zeros for no text."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ GROUP_OF_BYTE / max(len(text), 1)
    pairs = len(set(zip(words, words[1:])))
    return [*np.sqrt(shares), len(set(words)) / max(len(words), 1), pairs / max(len(words) - 1, 1),
            len(set(lines)) / len(lines), np.log1p(len(words)), np.log1p(len(text) / max(len(words), 1)),
            float(not words)]


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                  max_sample: int = MAX_SAMPLE) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs(doc_id, text)``: the probability that its text is good.

    ``labels(doc_id, quality)`` names trusted good documents as 1; other labels
    teach nothing. Only documents where ``learn_from``, a condition on doc_id,
    holds are learned from: at most ``max_sample`` good ones, and all unlabelled
    ones, of which as many serve to find a first model. Every text is scored whole; null and empty texts score
    alike, and other columns are ignored. Where there is nothing to learn
    from, every score is 0.5.
    """
    described = stored(docs.select("doc_id", _features(F.col("text")).alias("features")), "text-features")
    model = _learn(described, labels, learn_from, max_sample)
    score = F.lit(0.5) if model is None else 1 / (1 + F.exp(-_logit(F.col("features"), *model)))
    return described.select("doc_id", score.alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``ACCEPTED``, by a model learned as in :func:`score_quality`.

    Every row is judged by its own text, whatever its doc_id; null and empty
    texts alike. Where there is nothing to learn from, all stay. No text is
    moved: features are worked out again where the rows lie.
    """
    described = stored(docs.select("doc_id", _features(F.col("text")).alias("features")), "text-features")
    model = _learn(described, labels, None, max_sample)
    if model is None:
        return docs
    return docs.where(_logit(_features(docs["text"]), *model) >= float(np.log(ACCEPTED / (1 - ACCEPTED))))


def _features(text: Column) -> Column:
    describe = F.arrow_udf(
        lambda texts: pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float32())), "array<float>")
    return describe(text.cast("binary"))


def _learn(described: DataFrame, labels: DataFrame, learn_from: Column | None,
           max_sample: int) -> tuple[np.ndarray, float] | None:
    """Weights and bias learned from ``described(doc_id, features)``; None if there is nothing to learn from."""
    learned = described.where(F.lit(True) if learn_from is None else learn_from)
    trusted = labels.where("quality = 1").select("doc_id")
    good = _sample(learned.join(trusted, "doc_id", "left_semi"), max_sample)
    all_unlabelled = stored(learned.join(labels, "doc_id", "left_anti"), "unlabelled")  # read in each of the last steps
    unlabelled = _sample(all_unlabelled, max_sample)
    if not len(good) or not len(unlabelled):
        return None

    def shares(weights: np.ndarray, bias: float, cutoffs: np.ndarray) -> np.ndarray:
        scores = all_unlabelled.select(_logit(F.col("features"), weights, bias).alias("logit"))
        return np.array(scores.agg(*(F.avg((F.col("logit") >= float(c)).cast("int")) for c in cutoffs)).first(), np.float64)

    def slope(weights: np.ndarray, bias: float) -> tuple[float, np.ndarray]:
        score = 1 / (1 + F.exp(-_logit(F.col("features"), weights, bias)))
        steep = all_unlabelled.select("features", score.alias("score")).withColumn("steep", F.col("score") * (1 - F.col("score")))
        sums = steep.agg(F.avg("score"), *(F.avg(F.col("steep") * F.col("features")[i]) for i in range(len(weights))), F.avg("steep")).first()
        return sums[0], np.array(sums[1:], np.float64)

    return fit(good, unlabelled, shares, slope)


def _logit(features: Column, weights: np.ndarray, bias: float) -> Column:
    return F.aggregate(F.zip_with(features, F.array(*map(F.lit, map(float, weights))), lambda x, w: x * w),
                       F.lit(float(bias)), lambda total, x: total + x)


def _sample(described: DataFrame, size: int) -> np.ndarray:
    """Features of up to ``size`` documents, the first in a hashed order."""
    rows = described.orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(size).select("features").collect()
    return np.array([row[0] for row in rows], np.float64)


def fit(good: np.ndarray, unlabelled: np.ndarray, shares: Callable[[np.ndarray, float, np.ndarray], np.ndarray],
        slope: Callable[[np.ndarray, float], tuple[float, np.ndarray]]) -> tuple[np.ndarray, float]:
    """Weights and bias of the model with the least non-negative unbiased risk, under the sigmoid loss.

    The risk of taking bad documents for good ones is estimated as the
    unlabelled texts' loss less the part that good ones among them explain.
    Where that estimate falls below zero, which no true risk can, the step
    goes the other way to undo the overfitting. ``shares(weights, bias, cutoffs)``
    tells which share of all unlabelled texts scores at least each cutoff, and
    ``slope(weights, bias)`` their mean score and how it rises with each weight
    and the bias. The descent begins on the given ``unlabelled`` texts, a sample, and
    ends on all of them.
    """
    both = np.concatenate([good, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
    good, unlabelled = (np.column_stack([(x - mean) / scale, np.ones(len(x))]) for x in (good, unlabelled))

    def apart(weights: np.ndarray) -> np.ndarray:
        """Slope of the plain logistic loss that tells good from unlabelled."""
        return (_sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
                - _sigmoid(-(good @ weights)) @ good / len(good))

    def unscaled(weights: np.ndarray) -> tuple[np.ndarray, float]:
        return weights[:-1] / scale, float(weights[-1] - (weights[:-1] / scale) @ mean)

    def of_sample(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(unlabelled @ weights)
        return scores.mean(), scores * (1 - scores) @ unlabelled / len(unlabelled)

    def of_all(weights: np.ndarray) -> tuple[float, np.ndarray]:
        score, rise = slope(*unscaled(weights))
        return score, np.append((rise[:-1] - rise[-1] * mean) / scale, rise[-1])

    def risk(weights: np.ndarray, of_unlabelled: Callable[[np.ndarray], tuple[float, np.ndarray]], decay: float) -> np.ndarray:
        of_good, (score, rise) = _sigmoid(good @ weights), of_unlabelled(weights)
        good_slope = of_good * (1 - of_good) @ good / len(good)
        bad_slope = rise - prior * good_slope
        return (bad_slope - prior * good_slope if score >= prior * of_good.mean() else -bad_slope) + decay * weights

    start = _descend(lambda weights: apart(weights) + DECAY * weights, np.zeros(good.shape[1]))
    prior = class_prior(good @ start, lambda cutoffs: shares(*unscaled(start), cutoffs))
    first = _descend(lambda weights: risk(weights, of_sample, DECAY), start)
    return unscaled(_descend(lambda weights: risk(weights, of_all, DECAY), first, LAST_STEPS, rate=0.01))


def class_prior(good: np.ndarray, unlabelled_above: Callable[[np.ndarray], np.ndarray]) -> float:
    """The share of good documents among the unlabelled, from good ones' scores and the unlabelled's shares above cutoffs.

    Above a score that bad texts don't reach, the unlabelled are as many times
    rarer than the good as their share of good ones says. The smallest ratio
    over cutoffs that keep at least half of the good estimates that share.
    """
    cutoffs = np.quantile(good, np.linspace(0, 0.5, 51)) - 1e-9  # equal texts may differ by rounding
    return min(1.0, float(min(unlabelled_above(cutoffs) / [(good >= c).mean() for c in cutoffs])))


def _descend(slope: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, steps: int = 1000,
             rate: float = 0.03) -> np.ndarray:
    """Adam's gradient descent."""
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        now = slope(weights)
        first, second = 0.9 * first + 0.1 * now, 0.999 * second + 0.001 * now**2
        weights = weights - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
