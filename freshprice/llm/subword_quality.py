"""Quality classifier: learned vectors of words and character n-grams, averaged per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshprice.llm.subwords import BUCKETS, WordFeatures, in_pieces, sampled_texts

# The classifier learns from up to so many documents of each label.
MOST_LABELLED = 1500
DIMENSIONS = 8
EPOCHS = 4
RATE = 0.5

# Buckets after the hashed ones: a word that repeats the one before it, and one that doesn't.
_REPEAT, _CHANGE = BUCKETS, BUCKETS + 1


def _document_features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text, its distinct features and the share of each."""
    for start in range(0, len(texts), 250):
        split = [text.split() for text in texts[start : start + 250]]
        place = {word: i for i, word in enumerate(dict.fromkeys(w for words in split for w in words))}
        features = WordFeatures(place).grouped()
        for words in split:
            at = [place[w] for w in words]
            repeats = sum(a == b for a, b in zip(at, at[1:]))
            pairs = np.repeat([_REPEAT, _CHANGE], [repeats, max(0, len(at) - 1 - repeats)])
            ids = np.concatenate([pairs, *(features[i] for i in at)]).astype(np.int32)
            ids, counts = np.unique(ids, return_counts=True)
            yield ids, (counts / max(1, counts.sum())).astype(np.float32)


def fit(good: list[str], bad: list[str], seed: int = 0) -> tuple[np.ndarray, float]:
    """Train by stochastic gradient descent; returns a weight per feature and a bias.

    A document is the average of its features' vectors, followed by a softmax over the two labels.
    Since both steps before the softmax are linear, the trained vectors and output layer reduce to
    one weight per feature: what it adds to the log odds of a good text, averaged over the document.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS + 2, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    documents = list(_document_features([*bad, *good]))
    labels = np.repeat([0, 1], [len(bad), len(good)])
    # Both labels weigh the same in total.
    weight = len(labels) / 2 / np.maximum(1, [len(bad), len(good)])
    steps = EPOCHS * len(labels)
    for step in range(steps):
        if step % len(labels) == 0:
            order = rng.permutation(len(labels))
        i = order[step % len(labels)]
        ids, share = documents[i]
        hidden = share @ vectors[ids]
        scores = np.exp((s := hidden @ output + bias) - s.max())
        error = scores / scores.sum()
        error[labels[i]] -= 1
        error *= RATE * weight[labels[i]] * (1 - step / steps)
        back = output @ error
        output -= np.outer(hidden, error)
        bias -= error
        vectors[ids] -= np.outer(share * min(len(ids), 100), back)
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def score_texts(texts: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability that each text is good; a text without words gets that of the bias alone."""
    split = [text.split() if text else [] for text in texts]
    place: dict[str, int] = {}
    at = [np.fromiter((place.setdefault(w, len(place)) for w in words), np.int64, len(words)) for words in split]
    features = WordFeatures(place)
    sums, sizes = features.sums(weights), np.bincount(features.owner, minlength=len(place))
    odds = np.full(len(texts), bias)
    for i, words in enumerate(at):
        if len(words):
            repeats = np.count_nonzero(words[1:] == words[:-1])
            total = sums[words].sum() + repeats * weights[_REPEAT] + (len(words) - 1 - repeats) * weights[_CHANGE]
            odds[i] += total / (sizes[words].sum() + len(words) - 1)
    return 1 / (1 + np.exp(-odds))


def quality(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Column:
    """A column that scores ``text`` from 0 to 1: higher means the label 1 is likelier.

    ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null); the classifier learns from the texts of
    up to ``most_labelled`` documents of each label.  Without any label all texts score 0.5.  Null
    and empty texts score the same: what the classifier holds of a text it knows nothing about.
    """
    good, bad = (
        [text for _, text in sampled_texts(documents, labels.where(F.col("quality") == label), most_labelled)]
        for label in (1, 0)
    )
    model = documents.sparkSession.sparkContext.broadcast(fit(good, bad))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(in_pieces(lambda piece: score_texts(piece, *model.value), texts.tolist()))

    return score(F.col("text").cast("string"))
