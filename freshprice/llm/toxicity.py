"""Toxicity classifier that learns from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshprice.llm.subwords import BUCKETS, WordFeatures, in_pieces, sampled_texts

# The classifier looks at features in this share of the toxic texts at least, if by the prior this
# share of all texts that have them is toxic.
SUPPORT = 0.03
PRECISION = 0.5
STEPS = 300
RATE = 0.05


def _distinct_words(text: str | None) -> set[str]:
    return set(text.lower().split()) if text else set()


def _counted(texts: list[str]) -> Iterator[np.ndarray]:
    """For every text, the feature ids of all its distinct words; few texts are held at a time."""
    for start in range(0, len(texts), 250):
        words = [_distinct_words(text) for text in texts[start : start + 250]]
        place = {word: i for i, word in enumerate(dict.fromkeys(w for x in words for w in x))}
        features = WordFeatures(place).grouped()
        for found in words:
            yield np.concatenate([np.empty(0, np.int64), *(features[place[w]] for w in found)])


def _document_share(texts: list[str]) -> np.ndarray:
    """Share of the texts that have each feature."""
    counts = np.zeros(BUCKETS)
    for ids in _counted(texts):
        counts[np.unique(ids)] += 1
    return counts / max(1, len(texts))


def _matrix(texts: list[str], chosen: np.ndarray) -> np.ndarray:
    """How many distinct words of each text have each chosen feature."""
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    out = np.zeros((len(texts), len(chosen)), np.float32)
    for row, ids in zip(out, _counted(texts)):
        at = column[ids]
        row += np.bincount(at[at >= 0], minlength=len(chosen))
    return out


def fit(toxic: list[str], unlabelled: list[str], prior: float) -> tuple[np.ndarray, float]:
    """Fit a linear classifier with the non-negative positive-unlabelled risk; weights and bias.

    With ``prior`` the share of toxic texts among the unlabelled, the risk on clean texts is the risk
    of calling unlabelled texts toxic less ``prior`` times that of calling toxic texts toxic.  It
    can't truly be negative, so when the estimate falls below zero, a step undoes it instead.
    """
    weights, bias = np.zeros(BUCKETS, np.float32), np.log(prior / (1 - prior))
    if not toxic or not unlabelled:
        return weights, float(bias)
    in_toxic, in_other = _document_share(toxic), _document_share(unlabelled)
    precision = prior * in_toxic / (in_other + 1 / len(unlabelled))
    chosen = np.flatnonzero((precision >= PRECISION) & (in_toxic >= SUPPORT))
    p, u = _matrix(toxic, chosen), _matrix(unlabelled, chosen)
    w, b = np.zeros(len(chosen), np.float32), np.float32(bias)
    moment, power = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30), dtype=np.float64))

    for step in range(1, STEPS + 1):
        on_p, on_u = sigmoid(p @ w + b), sigmoid(u @ w + b)
        clean_risk = prior * np.log1p(-on_p).mean() - np.log1p(-on_u).mean()
        # Slopes of the logistic loss for calling texts toxic (p: miss, u and p again: alarm).
        miss, alarm_u, alarm_p = prior * (on_p - 1) / len(p), on_u / len(u), -prior * on_p / len(p)
        if clean_risk < 0:
            slope_p, slope_u = -alarm_p, -alarm_u
        else:
            slope_p, slope_u = miss + alarm_p, alarm_u
        slope = np.append(p.T @ slope_p + u.T @ slope_u + 1e-4 * w, slope_p.sum() + slope_u.sum())
        moment = 0.9 * moment + 0.1 * slope
        power = 0.999 * power + 0.001 * slope**2
        move = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), np.float32(b - move[-1])
    weights[chosen] = w
    return weights, float(b)


def score_texts(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability that each text is toxic; a text without words gets that of the bias alone."""
    place: dict[str, int] = {}
    at = []
    for text in texts:
        words = _distinct_words(text)
        at.append(np.fromiter((place.setdefault(w, len(place)) for w in words), np.int64, len(words)))
    # Sorted, so that the order in which a set yields its words doesn't move the last digits.
    sums = WordFeatures(place).sums(weights)
    odds = bias + np.array([np.sort(sums[words]).sum() for words in at])
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def toxicity(documents: DataFrame, labels: DataFrame, unlabelled: DataFrame, most_toxic: int = 1500,
             most_unlabelled: int = 3000) -> Column:
    """A column that scores ``text`` from 0 to 1: higher means toxic is likelier.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null).  Confirmed toxic texts come from it, and
    the share of toxic ones among its rows is taken as their share in general.  ``unlabelled`` names
    further documents by ``doc_id``, whatever they are.  The classifier is trained on samples of both, of up
    to ``most_toxic`` and ``most_unlabelled`` texts, which the driver holds.  A ``doc_id`` that repeats is
    scored in each of its rows.  Without toxic examples all texts score that
    share.  Null and empty texts score the same, and low where toxic texts are few.
    """
    counts = labels.where("toxic is not null").agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    prior = min(0.5, max(0.001, counts or 0.0))
    toxic = [text for _, text in sampled_texts(documents, labels.where("toxic = 1"), most_toxic)]
    other = [text for _, text in sampled_texts(documents, unlabelled, most_unlabelled)]
    model = documents.sparkSession.sparkContext.broadcast(fit(toxic, other, prior))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(in_pieces(lambda piece: score_texts(piece, *model.value), texts.tolist()))

    return score(F.col("text").cast("string"))
