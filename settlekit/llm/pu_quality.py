"""Text quality learnt from good examples and unlabelled text.

Only documents known to be good are labelled; what bad text looks like is
learnt from how unlabelled text differs from them. The model minimises the
non-negative unbiased risk of positive-unlabelled learning, for which the
share of good documents among the unlabelled ones is estimated first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.common import about, texts, with_null_ids

# At most about this many good and as many unlabelled documents are learnt from.
EXAMPLES = 20_000
STEPS = 600
WINDOW = 64
# Words are counted in this many groups, by a hash.
WORD_GROUPS = 64
# How strongly weights of wording are held near zero.
CAUTION = 1000

UPPER = np.zeros(256, bool)
UPPER[ord("A"):ord("Z") + 1] = True
DIGIT = np.zeros(256, bool)
DIGIT[ord("0"):ord("9") + 1] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'-"]] = True


def shape(text: bytes) -> list[float]:
    """Traits of a whole text that do not depend on its language or length."""
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, int(seen[33:].sum()))
    fresh = [len(set(words[i:i + WINDOW])) / len(words[i:i + WINDOW]) for i in range(0, len(words), WINDOW)]
    return [seen[UPPER].sum() / size, seen[DIGIT].sum() / size, seen[SYMBOL].sum() / size, min(fresh, default=0.0),
            sum(fresh) / max(1, len(fresh)), sum(map(bytes.__eq__, words, words[1:])) / n,
            len(set(lines)) / len(lines), np.log1p(size / n), float(not words)]


SHAPES = len(shape(b""))


def wording(text: bytes) -> np.ndarray:
    """How large a part of a whole text's words falls into each group. The
    root keeps the frequent words from hiding the others."""
    groups = [crc32(word) % WORD_GROUPS for word in text.lower().split()]
    return np.sqrt(np.bincount(groups, minlength=WORD_GROUPS) / max(1, len(groups)))


def described(text: bytes) -> list[float]:
    """All traits of a text: shape, then wording."""
    return [*shape(text), *wording(text)]


def traits(docs: DataFrame) -> DataFrame:
    """doc_id and traits (shape, then wording) of every row of ``docs``
    (doc_id, text). A null text
    counts as empty, missing and repeated ids stay, other columns are ignored."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b["traits"] = [described(t) for t in b["text"]]
            yield b[["doc_id", "traits"]]

    return with_null_ids(texts(docs).mapInPandas(run, "doc_id long, traits array<double>"))


@dataclass(frozen=True)
class Quality:
    """A linear model over traits, measured in spreads from the middle of good
    documents, and how far each trait of shape lies from it either way."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.middle) / self.spread, -8, 8)
        return np.hstack([z, np.abs(z[:, :SHAPES]), np.ones((len(rows), 1))])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(rows) @ self.weights, -30, 30)))


def descend(good: np.ndarray, other: np.ndarray, prior: float | None) -> np.ndarray:
    """Weights of least risk under logistic loss. Without a prior, ``other``
    counts as all bad, which only ranks documents."""
    w, m, v = (np.zeros(good.shape[1]) for _ in range(3))
    # Few examples say little about wording, so they may move it only a little.
    penalty = np.full(len(w), 1e-4)
    penalty[SHAPES:SHAPES + WORD_GROUPS] += CAUTION / len(good)
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (good, other))
        as_good, as_bad, unlabelled = good.T @ (p - 1) / len(p), good.T @ p / len(p), other.T @ u / len(u)
        if prior is None:
            slope = as_good + unlabelled
        else:
            bad_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
            bad = unlabelled - prior * as_bad
            # The risk of bad text cannot be below zero; where its estimate
            # is, the fit has gone too far and takes a step back.
            slope = prior * as_good + bad if bad_risk >= 0 else -bad
        slope = slope + penalty * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        w = w - 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def share_of_good(good: np.ndarray, other: np.ndarray) -> float:
    """The largest share of good documents that unlabelled scores allow: above
    any score, unlabelled documents are at least as frequent as that share of
    the good ones."""
    cuts = np.quantile(good, np.linspace(0.05, 0.9, 30))
    return float(np.clip(min((other >= c).mean() / (good >= c).mean() for c in cuts), 0.01, 0.99))


def fit(good: np.ndarray, other: np.ndarray) -> Quality:
    """Learn from the traits of good and of unlabelled documents."""
    blank = Quality(good.mean(axis=0), good.std(axis=0) + 0.01, np.zeros(0), 0.5)
    p, u = blank.inputs(good), blank.inputs(other)
    ranking = descend(p, u, None)
    prior = share_of_good(p @ ranking, u @ ranking)
    return Quality(blank.middle, blank.spread, descend(p, u, prior), prior)


def learn(known: DataFrame, good_ids: DataFrame, examples: int = EXAMPLES) -> Quality:
    """Fit to about ``examples`` of the documents in ``good_ids`` (doc_id) and
    as many of all ``known`` ones (doc_id, traits). Without a good document
    nothing is learnt, and every text scores 0.5."""
    def rows(df: DataFrame) -> np.ndarray:
        return np.array(df.select("traits").toPandas()["traits"].tolist(), float).reshape(-1, SHAPES + WORD_GROUPS)

    good = rows(known.join(about(good_ids.distinct(), "doc_id", examples), "doc_id"))
    if not len(good):
        width = good.shape[1]
        return Quality(np.zeros(width), np.ones(width), np.zeros(width + SHAPES + 1), 0.5)
    return fit(good, rows(about(known, "doc_id", examples)))


def score(model: Quality) -> Column:
    """How likely the document with these ``traits`` is good, from 0 to 1."""
    @F.pandas_udf("double")
    def run(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(rows.tolist(), float)))

    return run("traits")
