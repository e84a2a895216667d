"""Reject unreadable and abusive documents with a scorer trained on the agreement of simple labellers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.hashing import BYTE_CODES, mix, span_hashes

BUCKETS = 1 << 22
STEM = 5
SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
_blank = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_upper = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_lower = np.where(_upper, np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_letter = ((_lower >= 97) & (_lower <= 122)) | (np.arange(256) >= 128)
#: What a byte counts as in a word's shape: capital, letter, digit or itself.
_shape = np.select([_upper, _letter, (np.arange(256) >= 48) & (np.arange(256) <= 57)], [65, 97, 48], np.arange(256)).astype(np.uint8)


class Scorer(NamedTuple):
    """Weights of the buckets that count, ascending by bucket, for the two reasons to reject."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: list[np.ndarray]) -> np.ndarray:
        """For each document: how likely it is unreadable, and abusive; not at all without features."""
        total = np.tile(self.bias, (len(features), 1))
        for row, own in enumerate(features):
            total[row] += self.weights[np.isin(self.buckets, own, assume_unique=True)].sum(axis=0) if len(own) else -np.inf
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def profile(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct feature buckets, and which of the readability labellers object.

    Features are words, their first letters, and how common each shape of word
    is. The labellers look at symbols, exclamation marks, capitals, words said
    twice in a row and repeated lines, each as a share.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    starts, ends = _spans(~_blank[data])
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(5, dtype=bool)
    words = span_hashes(BYTE_CODES[data], starts, ends)
    again = np.flatnonzero(words[1:] == words[:-1])
    shaped = _shape[data]
    new = np.append(True, shaped[1:] != shaped[:-1])
    at = np.append(0, np.cumsum(new))
    shapes = span_hashes(BYTE_CODES[shaped[new]], at[starts + 1] - 1, at[ends])
    kinds, counts = np.unique(shapes, return_counts=True)
    kinds, counts = np.append(kinds, np.uint64(7)), np.append(counts, len(again))
    level = (10 * counts // len(starts)).astype(np.uint64)
    first, last = _spans(_letter[data])
    lower = BYTE_CODES[_lower[data]]
    plain, stems = span_hashes(lower, first, last), span_hashes(lower, first, np.minimum(first + STEM, last))
    found = np.concatenate([mix(plain + np.uint64(1)), mix(stems + np.uint64(2)), mix(kinds + level + np.uint64(3))[level > 0]])

    tally = np.bincount(data, minlength=256)
    lines = [line for line in (text or "").split("\n") if line.strip()]
    objects = [
        tally[SYMBOLS].sum() > 0.2 * len(starts), tally[ord("!")] > 0.3 * len(starts), tally[_upper].sum() > 0.5 * (~_blank[data]).sum(),
        len(again) > 0.2 * len(starts), len(lines) - len(set(lines)) > 0.4 * len(lines),
    ]
    return np.unique(found % np.uint64(BUCKETS)).astype(np.int64), np.array(objects)


def agreement(votes: np.ndarray, rounds: int = 200, mistakes: float = 0.005) -> np.ndarray:
    """Probability that each document has a fault, from labellers of unknown accuracy that look at overlapping faults.

    Expectation-maximisation over sound documents and one kind of fault for each
    labeller: how often every labeller objects to each kind follows from the
    documents' probabilities, and these follow from the rates. A labeller
    objects to at most the share ``mistakes`` of sound documents, and to half of those
    with its own fault at least; both rates are estimated within these limits.
    """
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    fired = patterns / np.maximum(1, patterns.sum(axis=1, keepdims=True))
    kinds = np.concatenate([np.where(patterns.any(axis=1), 0.1, 1)[:, None], 0.9 * fired], axis=1)
    own = np.arange(1, votes.shape[1] + 1)
    for _ in range(rounds):
        mass = kinds.T * counts
        rates = (mass @ patterns + 0.1) / (mass.sum(axis=1, keepdims=True) + 1)
        rates[0] = np.minimum(rates[0], mistakes)
        rates[own, own - 1] = np.maximum(rates[own, own - 1], 0.5)
        odds = np.log(mass.sum(axis=1) + 1e-3) + patterns @ np.log(rates).T + ~patterns @ np.log(1 - rates).T
        kinds = np.exp(odds - odds.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return 1 - kinds[which.ravel(), 0]


def _telling(held: np.ndarray, hits: np.ndarray, rate: float) -> np.ndarray:
    """How many standard errors the documents that hold each feature lie from the overall rate of the label."""
    return np.where(held > 1, (hits - held * rate) / np.sqrt(held * rate * (1 - rate) + 1e-9), 0)


def _logistic(matrix: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression on soft labels, by Newton's method."""
    weights, penalty = np.zeros(matrix.shape[1]), ridge * np.eye(matrix.shape[1])
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30)))
        slope = matrix.T @ (target - chance) - ridge * weights
        weights += np.linalg.solve((matrix * (chance * (1 - chance))[:, None]).T @ matrix + penalty, slope)
    return weights


def _without_copies(features: list[np.ndarray]) -> np.ndarray:
    """One document of each set that shares its smallest features under two hashes, as near copies mostly do."""
    smallest = lambda own, salt: int(mix(own.astype(np.uint64) + np.uint64(salt)).min()) if len(own) else 0
    keys = np.array([[smallest(own, salt) for salt in (1 << 30, 1 << 31)] for own in features], dtype=np.uint64).reshape(-1, 2)
    return np.sort(np.unique(keys, axis=0, return_index=True)[1])


def train(features: list[np.ndarray], objections: np.ndarray, abusive: np.ndarray, most: int = 400) -> Scorer:
    """Fit the scorer to documents' features, the readability labellers' votes and known labels for abuse.

    Words and stems that are mostly found in documents labelled abusive form two
    labellers; the known label is the third. The scorer weighs the ``most``
    features that tell the classes apart best. Of near copies one counts, or the
    chance words of a much copied document would pass for signs of its faults.
    """
    own = _without_copies(features)
    features, objections, abusive = [features[i] for i in own], objections[own], abusive[own]
    rows = np.repeat(np.arange(len(features), dtype=np.int32), [len(f) for f in features])
    names, cols = np.unique(np.concatenate([*features, np.zeros(0, dtype=np.int64)]), return_inverse=True)
    count = lambda weights=None: np.bincount(cols, weights=weights, minlength=len(names))
    held, hits = count(), count(abusive[rows])
    told = (_telling(held, hits, abusive.mean()) > 4) & (hits > 0.8 * held)
    hits = np.bincount(rows, weights=told[cols], minlength=len(features))
    targets = np.stack([agreement(objections), agreement(np.stack([hits > 0, hits > 2, abusive > 0], axis=1))], axis=1)

    weights, bias = np.zeros((len(names), 2)), np.zeros(2)
    for k in range(2):
        strength = np.abs(_telling(held, count(targets[rows, k]), targets[:, k].mean()))
        chosen = np.sort(np.argsort(-strength, kind="stable")[:most])
        chosen = chosen[strength[chosen] > 4]
        matrix = np.zeros((len(features), len(chosen) + 1), dtype=np.float32)
        kept = np.isin(cols, chosen)
        matrix[rows[kept], np.searchsorted(chosen, cols[kept])] = 1
        matrix[:, -1] = 1
        fitted = _logistic(matrix, targets[:, k])
        weights[chosen, k], bias[k] = fitted[:-1], fitted[-1]
    used = np.flatnonzero(weights.any(axis=1))
    return Scorer(names[used], weights[used], bias)


def fit(documents: DataFrame, labels: DataFrame, sample: int = 5_000, widest: int = 10_000) -> Scorer:
    """Train on at most ``sample`` labelled documents, chosen by a hash of doc_id; labels has doc_id and toxic.

    Their features come to the driver, about 10 kB for a document of 500 words. A
    text with more than ``widest`` features trains with those of the lowest
    buckets, which are a random choice, so 40 kB is the most. A repeated label
    counts once, abusive if any copy is; documents that share a doc_id share its
    label. Without labelled documents, the scorer rejects nothing.
    """
    chosen = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [profile(text) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [f[:widest].astype("<i4").tobytes() for f, _ in found], "votes": [v.tobytes() for _, v in found]})

    rows = texts.mapInPandas(profiles, "toxic double, features binary, votes binary").collect()
    votes = np.array([np.frombuffer(row.votes, dtype=bool) for row in rows]).reshape(len(rows), 5)
    if not rows:
        return Scorer(np.zeros(0, dtype=np.int64), np.zeros((0, 2)), np.full(2, -5.0))
    return train([np.frombuffer(row.features, dtype="<i4").astype(np.int64) for row in rows], votes, np.array([row.toxic for row in rows]))


def classify(documents: DataFrame, scorer: Scorer, most_unreadable: float = 0.5, most_abusive: float = 0.3) -> DataFrame:
    """Score whole texts: the input's columns as ``document``, then ``unreadable``, ``abusive`` and ``kept``.

    A document goes when either probability exceeds its limit. A null or empty
    text shows nothing against it and stays.
    """

    @F.pandas_udf("unreadable double, abusive double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(scorer.probabilities([profile(text)[0] for text in batch]), columns=["unreadable", "abusive"])

    scored = documents.select(F.struct("*").alias("document"), score(F.col("text").cast("string")).alias("score"))
    kept = (F.col("score.unreadable") <= most_unreadable) & (F.col("score.abusive") <= most_abusive)
    return scored.select("document", "score.unreadable", "score.abusive", kept.alias("kept"))
