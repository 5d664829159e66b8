"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only some toxic texts are confirmed; everything else is unlabelled, not clean.  The
classifiers minimise the non-negative positive-unlabelled risk with the logistic loss:
the negative risk of the unlabelled texts, less the share that the positives among them
account for (the class prior), is never allowed below zero.

The texts of a fit stay in Spark, which counts their features.  What reaches the driver is
the list of telling features and, for each of a bounded number of texts, which of them it has.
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

from barwise.llm.common import ready, stored

POSITIVES = 2_000      # confirmed toxic texts that a fit reads (about; chosen by hash)
UNLABELLED = 6_000     # unlabelled texts that a fit reads (about)
FEATURES = 512         # words and word beginnings that a model knows
CLASSIFIERS = 5        # each fitted to its own resampled texts; scores are their mean
STEPS, RATE, DECAY = 300, 0.05, 1e-4
BEGINNINGS = (3, 4, 5)  # letters of a word's beginning that count as a feature

WORD = re.compile(r"\w+")


def text_features(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text and their beginnings (marked by ^)."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({"^" + w[:n] for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass
class ToxicityModel:
    """Column numbers of the known features, and weights and biases of the classifiers."""

    columns: dict[str, int]
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: str | None) -> float:
        """Mean probability over the classifiers; a text with no known feature gets the
        one that the biases give, as do null and empty texts."""
        known = self.columns
        found = set()
        for word in set(WORD.findall((text or "").lower())):
            for key in (word, *("^" + word[:n] for n in BEGINNINGS if len(word) > n)):
                if key in known:
                    found.add(known[key])
        margins = self.biases + self.weights[:, sorted(found)].sum(axis=1)
        return float(np.mean(1 / (1 + np.exp(-np.clip(margins, -30, 30)))))


def telling_features(texts: DataFrame, prior: float, most: int | None) -> dict[str, int]:
    """Features more frequent among positives than chance explains, the strongest first.

    ``texts`` has text and positive.  The share of a feature among clean texts is that among
    the unlabelled ones less what the positives in them account for.  The evidence is the
    log-likelihood ratio of the count among positives, and must exceed the logarithm of the
    number of features tried.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {True: Counter(), False: Counter()}
            for text, positive in zip(batch["text"], batch["positive"]):
                found[bool(positive)].update(text_features(text))
            for positive, counts in found.items():
                if not counts:
                    continue
                yield pd.DataFrame({"feature": list(counts), "positive": positive, "times": list(counts.values())})

    positives, others = texts.agg(F.count_if("positive"), F.count_if(~F.col("positive"))).first()
    if not positives or not others:
        return {}
    counts = (texts.mapInPandas(count, "feature string, positive boolean, times long").groupBy("feature")
              .agg(F.sum(F.when(F.col("positive"), F.col("times")).otherwise(0)).cast("double").alias("n"),
                   F.sum(F.when(F.col("positive"), 0).otherwise(F.col("times"))).alias("rest")).filter("n > 0"))
    counts = stored(counts, "features")
    clean = (F.col("rest") / others - prior * F.col("n") / positives) / (1 - prior)
    expected = positives * F.greatest(clean, F.lit(0.5 / others))
    evidence = F.col("n") * F.ln(F.col("n") / F.col("expected")) - (F.col("n") - F.col("expected"))
    best = (counts.filter("n >= 2").withColumn("expected", expected).filter("n > 2 * expected")
            .withColumn("evidence", evidence).filter(F.col("evidence") > float(np.log(counts.count() + 1)))
            .orderBy(F.desc("evidence"), "feature"))
    return {r.feature: i for i, r in enumerate((best if most is None else best.limit(most)).select("feature").collect())}


def fit_classifier(x: np.ndarray, positive: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk (Adam over all rows).

    ``x`` has a row of 0/1 features per text, ``positive`` marks confirmed toxic rows;
    the other rows stand for all texts, toxic ones included.
    """
    weights = np.zeros(x.shape[1] + 1, np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    p, u = x[positive], x[~positive]
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        mp, mu = p @ weights, u @ weights
        sp, su = 1 / (1 + np.exp(-mp)), 1 / (1 + np.exp(-mu))
        as_negative = np.logaddexp(0, mu).mean() - prior * np.logaddexp(0, mp).mean()
        slope_negative = su @ u / len(u) - prior * (sp @ p) / len(p)
        if as_negative >= 0:
            slope = prior * ((sp - 1) @ p) / len(p) + slope_negative
        else:  # the unlabelled texts are fitted too closely: step back
            slope = -slope_negative
        slope[:-1] += DECAY * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    # Set the bias so that the mean score of the unlabelled texts is the class prior.
    margins, low, high = u[:, :-1] @ weights[:-1], -30.0, 30.0
    for _ in range(40):
        bias = (low + high) / 2
        if np.mean(1 / (1 + np.exp(-(margins + bias)))) > prior:
            high = bias
        else:
            low = bias
    return weights[:-1], bias


def fit_model(columns: dict[str, int], known: list[np.ndarray], positive: np.ndarray, prior: float,
              seed: int = 7) -> ToxicityModel:
    """Fit the classifiers to texts with the ``known`` column numbers.

    Without telling features, all scores are the prior.
    """
    prior = min(max(prior, 1e-4), 0.9)
    if not columns:
        return ToxicityModel({}, np.zeros((1, 0)), np.array([np.log(prior / (1 - prior))]))
    x = np.zeros((len(known), len(columns)), np.float32)
    for row, found in zip(x, known):
        row[found] = 1
    rng, (marked, others) = np.random.default_rng(seed), (np.flatnonzero(positive), np.flatnonzero(~positive))
    fits = []
    for _ in range(CLASSIFIERS):
        rows = np.concatenate((rng.choice(marked, len(marked)), rng.choice(others, len(others))))
        fits.append(fit_classifier(x[rows], positive[rows], prior))
    return ToxicityModel(columns, np.stack([w for w, _ in fits]), np.array([b for _, b in fits]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", positives: int | None = POSITIVES, unlabelled: int | None = UNLABELLED,
                   features: int | None = FEATURES) -> ToxicityModel:
    """Fit a model to the labelled part of ``docs``.

    ``labels`` holds 1 for confirmed toxic ids; other labels only help to estimate the
    class prior, the share of 1 among all labels.  A fit reads about ``positives`` confirmed and
    ``unlabelled`` other texts, chosen by a hash of their id, and keeps the ``features`` most
    telling features; None lifts a bound.  Ids labelled more than once count as toxic if any
    label says so; null ids and labels are ignored.
    """
    ready(docs.sparkSession)
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .filter("id is not null and label is not null")
              .groupBy("id").agg(F.max("label").alias("label")))
    total, toxic = marked.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    prior = min(max(toxic / total if total else 0.0, 1e-4), 0.9)
    rows = docs.select(F.col(id_col).alias("id")).count()
    unit = F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1 << 30)) / float(1 << 30)

    def share(most: int | None, of: int) -> float:
        return 2.0 if most is None else most / max(of, 1)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = marked.filter((F.col("label") == 1) & (unit < share(positives, toxic))).select("id")
    read = stored(texts.join(chosen, "id").withColumn("positive", F.lit(True)).unionByName(
        texts.filter(unit < share(unlabelled, rows)).withColumn("positive", F.lit(False))), "examples")
    columns = telling_features(read, prior, features)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "positive": batch["positive"], "known": [
                sorted(columns[f] for f in text_features(t) if f in columns) for t in batch["text"]]})

    # Short lists of numbers for the bounded sample, in an order that repeats.
    found = (read.withColumn("id", F.xxhash64("id")).mapInPandas(find, "id long, positive boolean, known array<int>")
             .orderBy("positive", "id", "known").select("positive", "known").collect() if columns else [])
    return fit_model(columns, [np.array(r.known, np.int64) for r in found], np.array([r.positive for r in found], bool), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each whole text; higher is likelier toxic."""
    ready(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))
