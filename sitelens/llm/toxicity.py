"""Toxicity scores by weak supervision.

Many voters look at a text: one per word or word beginning that toxic training
texts use far more often than others.  A voter says toxic or abstains.  A
generative model estimates by expectation-maximisation how often each voter
fires on toxic and on other texts, and the correlations between voters that the
hidden label does not explain; correlated voters share their weight.  Its
posterior labels train a linear classifier, which then scores every whole text.

The voters and both models are fitted on at most ``TRAINING_ROWS`` labelled
texts, picked by a hash of their id; scoring reads all texts.  Labels, language,
source and id are no input of a score.

Defined results: NULL and empty texts get the score of a text without any
signal; an empty table gives an empty table; without toxic training texts there
are no voters and all scores are 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
#: Voters at most, and how many times more often than others toxic texts must use their term.
MAX_VOTERS, MIN_RATIO = 300, 12
_LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that can be voters.
BEGINNINGS = (4, 5, 6, 7)


def terms(text: str | None) -> Counter:
    """Words, and beginnings of longer words (marked with *), with their counts."""
    words = Counter(_LETTERS.findall((text or "").lower()))
    out = Counter(words)
    for n in BEGINNINGS:
        for w, k in words.items():
            if len(w) > n:
                out[w[:n] + "*"] += k
    return out


@dataclass
class ToxicityModel:
    """Voters by term, and the linear classifier over their counts."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per voter log(1 + count), and last how many different voters fire."""
        out = np.zeros((len(texts), len(self.voters) + 1))
        starts = {t.rstrip("*")[:3] for t in self.voters}
        for row, text in zip(out, texts):
            for w in _LETTERS.findall((text or "").lower()):
                if w[:3] in starts:
                    for term in (w, *(w[:n] + "*" for n in BEGINNINGS if len(w) > n)):
                        if term in self.voters:
                            row[self.voters[term]] += 1
            row[-1] = np.count_nonzero(row)
        return np.log1p(out)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights + self.bias, -500, 500)))


def choose_voters(texts: list[str | None], toxic: np.ndarray) -> list[str]:
    """Terms whose share of toxic texts is well above that of others."""
    seen = [Counter(), Counter()]
    for text, t in zip(texts, toxic):
        seen[int(t)].update(terms(text).keys())
    n = [max(1, int((toxic == k).sum())) for k in (0, 1)]
    found = []
    for term, k in seen[1].items():
        other = seen[0][term]
        sure = max(0.0, k - 2 * k ** 0.5)  # what is left of the count after two standard deviations
        ratio = (sure / n[1]) / ((other + 1) / n[0])
        if ratio >= MIN_RATIO:
            found.append((-k * np.log(ratio), term))
    return [term for _, term in sorted(found)[:MAX_VOTERS]]


def label_model(fires: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of toxic for each row of votes (1 fires, 0 abstains).

    ``prior`` is the share of toxic texts.
    """
    prior = min(max(prior, 1e-4), 0.9)
    n, m = fires.shape
    post = np.where(fires.sum(axis=1) > 1, 0.9, 0.02)
    share = np.ones(m)
    for step in range(rounds):
        hit, miss = (post @ fires + 0.5) / (post.sum() + 1), ((1 - post) @ fires + 0.05) / ((1 - post).sum() + 1)
        hit = np.maximum(hit, miss)
        if step == 5:
            rest = fires - np.outer(post, hit) - np.outer(1 - post, miss)
            spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
            together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
            share = 1 / np.where(together > 0.6, together, 0).sum(axis=1).clip(1)
        # A voter that abstains says nothing; one that fires counts by its share among correlated voters.
        odds = np.log(prior / (1 - prior)) + fires @ (share * np.log(hit / miss))
        after = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(after - post).max() < 1e-5:
            break
        post = after
    return post


def fit(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Choose voters, estimate posterior labels and train the classifier on them."""
    voters = {t: k for k, t in enumerate(choose_voters(texts, toxic))}
    model = ToxicityModel(voters, np.zeros(len(voters) + 1), -30.0)
    if not voters:
        return model
    x = model.features(texts)
    post = label_model((x[:, :-1] > 0).astype(float), float(toxic.mean()))
    w, b = np.zeros(x.shape[1]), -2.0
    speed = np.zeros(x.shape[1] + 1)
    for _ in range(1500):
        off = 1 / (1 + np.exp(-np.clip(x @ w + b, -50, 50))) - post
        grad = np.append(x.T @ off / len(x) + 1e-5 * w, off.mean())
        speed = 0.9 * speed - 2.0 * grad
        w, b = w + speed[:-1], b + speed[-1]
    return ToxicityModel(voters, w, float(b))


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``TRAINING_ROWS`` rows of ``labels`` (id, label); rows without a label are left out."""
    some = labels.where(F.col(label_col).isNotNull()).select(id_col, label_col) \
        .orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_ROWS)
    rows = docs.select(id_col, text_col).join(F.broadcast(some), id_col).select(text_col, label_col, id_col) \
        .toPandas().sort_values(id_col, kind="stable")
    return fit(rows[text_col].tolist(), rows[label_col].to_numpy(dtype=float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()), dtype=float)

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn("toxicity", F.pandas_udf(score, "double")(F.col(text_col)))
