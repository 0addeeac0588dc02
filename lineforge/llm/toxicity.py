"""Toxicity scores from weak supervision: many voters, a label model and a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.batches import portions
from lineforge.operators.joins import join_measured, materialize, materialize_measured

# Labelled documents that the model is fitted on at most.
SAMPLE = 20_000
# Words and stems in the lexicon at most; each is a voter of its own.
LEXICON = 200

# Letters of a stem, which stands for all longer words that begin with it.
STEM = 4
# Share of toxic documents that the given labels miss at most; they call five times fewer clean
# ones toxic. Keeps the model on toxicity, not on another trait that splits the documents.
LABEL_ERRORS = 0.1

_LETTERS = re.compile(r"[^\W\d_]+")
# Patterns that vote besides the lexicon: shouting, and runs of exclamation or question marks.
PATTERNS = {
    "shouting": re.compile(r"(?:\b[^\W\d_a-z]{3,}\b[^\w\n]+){5}"),
    "exclaiming": re.compile(r"[!?]{3,}"),
    "censored word": re.compile(r"\b[^\W\d_]+[*@#$]{2,}[^\W\d_]+\b"),
}


def terms_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and the stems ``abcd*`` of the longer ones."""
    words = set(_LETTERS.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word, by label; summed for some documents before they are shuffled."""
    for batch in portions(batches):
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update(terms_of(text))
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string())] + [pa.array([c[w] for w in words], pa.int64()) for c in counts],
            ["word", "clean", "toxic"],
        )


@dataclass(frozen=True)
class Voters:
    """Lexicon words and patterns that speak for toxicity where they occur."""

    lexicon: dict[str, int]

    def __len__(self) -> int:
        return len(self.lexicon) + len(PATTERNS)

    def hits(self, text: str | None) -> list[int]:
        """Numbers of the voters that find something in the whole text."""
        found = [self.lexicon[w] for w in terms_of(text) & self.lexicon.keys()]
        start = len(self.lexicon)
        return found + [start + i for i, p in enumerate(PATTERNS.values()) if p.search(text or "")]


def lexicon_of(terms: list[str]) -> dict[str, int]:
    """Numbers for the terms, best first; of a word and its stem only the better one stays."""
    chosen: dict[str, int] = {}
    stems = set()
    for term in terms:
        stem = term if term.endswith("*") else term[:STEM] + "*"
        if stem not in chosen and (term != stem or stem not in stems):
            stems.add(stem)
            chosen[term] = len(chosen)
    return chosen


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability that each document is toxic, given what the voters found.

    A generative model: every voter speaks up with one rate in toxic and another in clean
    documents, both estimated by expectation maximisation, and abstains otherwise. That no
    voter found anything is a vote too, and so are the given labels, whose errors are
    estimated as at most ``LABEL_ERRORS``. Voters that agree more often than their rates
    explain are correlated, and share their weight instead of counting several times.
    """
    nothing = votes.sum(axis=1) == 0
    votes = np.column_stack([votes, nothing, labels == 0, labels == 1]).astype(float)
    belief = np.clip(labels.astype(float), LABEL_ERRORS / 5, 1 - LABEL_ERRORS)
    for _ in range(rounds):
        rates, rests = [], []
        for toxic, share in ((True, belief), (False, 1 - belief)):
            rate = np.clip((share @ votes + 0.1) / (share.sum() + 0.2), 1e-4, 1 - 1e-4)
            missed = min(rate[-2 if toxic else -1], LABEL_ERRORS if toxic else LABEL_ERRORS / 5)
            rate[-2:] = (missed, 1 - missed) if toxic else (1 - missed, missed)
            rates.append(rate)
            rests.append((votes - rate) * np.sqrt(share)[:, None])
        rest = np.concatenate(rests)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        correlation = np.clip((rest.T @ rest) / spread / spread[:, None], 0, 1)
        correlation[correlation < 0.5] = 0
        weight = 1 / np.maximum(correlation.sum(axis=0), 1)
        prior = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        odds = votes @ (weight * np.log(rates[0] / rates[1])) + np.log(prior / (1 - prior))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def linear_classifier(votes: np.ndarray, target: np.ndarray, penalty: float = 0.002) -> np.ndarray:
    """Weights (the last one the constant) of a logistic regression on soft labels."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + ridge * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        total = self.weights[self.voters.hits(text)].sum() + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents, picked by a hash of their id.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1);
    rows with a null in these are ignored. Without labelled documents every score is the same.
    """
    wanted = labels.where("doc_id is not null and toxic in (0, 1)")
    wanted = wanted.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    wanted, _, size = materialize_measured(wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    known = materialize(join_measured(docs.select("doc_id", "text"), wanted, size, "doc_id"))
    counts = known.select("text", "toxic").mapInArrow(
        _counted, "word string, clean bigint, toxic bigint"
    )
    total = known.agg(
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("all")
    ).first()
    toxic, clean = total["toxic"] + 1, total["all"] - total["toxic"] + 1
    ratio = F.log(((F.col("toxic") + 0.1) / toxic) / ((F.col("clean") + 0.1) / clean))
    found = (
        counts.groupBy("word")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= 3) & (ratio > 2))
        .orderBy(F.desc(ratio * F.sqrt("toxic")), "word")
        .limit(LEXICON)
        .collect()
    )
    voters = Voters(lexicon_of([row["word"] for row in found]))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            hits = [voters.hits(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array(hits, pa.list_(pa.int32()))], ["toxic", "hits"]
            )

    rows = known.select("text", "toxic").mapInArrow(vote, "toxic int, hits array<int>").collect()
    votes = np.zeros((len(rows), len(voters)), np.float32)
    for line, row in zip(votes, rows, strict=True):
        line[row["hits"]] = 1
    if not rows:
        return ToxicityModel(voters, np.zeros(len(voters) + 1))
    belief = label_model(votes, np.array([row["toxic"] for row in rows]))
    return ToxicityModel(voters, linear_classifier(votes, np.clip(belief, 0.02, 0.98)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row, from the whole text; null texts count as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            scores = pa.array(map(model.score, batch["text"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scored, "doc_id bigint, score double"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``threshold``, all columns kept.

    Only texts go to Python, and only scores come back.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(t.as_py()) for t in texts), pa.float64())

    return docs.where(score("text") < threshold)
