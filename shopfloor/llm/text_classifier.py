"""Linear text classifiers over hashed words, fitted to a bounded labelled sample.

A document's features are its distinct words (lower-cased A-Z, hashed), the
last two bytes of its words, and how often a word repeats the one before it.
Features that no class favours clearly are left out before the logistic
regression is fitted, so a model is a small table of weights. Scoring is numpy
inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.hashing import chunks, text_bytes, word_hashes

_WORD_BITS = 18
_ENDINGS = 1 << _WORD_BITS
_REPEATS = _ENDINGS + (1 << 16)
N_FEATURES = _REPEATS + 16

# At most this many labelled documents are gathered to fit a model. The bound
# keeps the sample in tens of MB; statistics and decisions use all rows.
MAX_TRAINING_DOCUMENTS = 8000


def chunk_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(document position, feature) of every distinct feature of the lower-case texts."""
    words, begins = word_hashes(texts)
    n_words = np.diff(begins)
    owner = np.repeat(np.arange(len(texts)), n_words)
    tail = np.frombuffer(b"  " + b" ".join(texts) + b" ", dtype=np.uint8)
    space = np.isin(tail, np.array([9, 10, 11, 12, 13, 32], dtype=np.uint8))
    last = np.flatnonzero(~space[:-1] & space[1:])
    endings = (tail[last - 1].astype(np.int64) << 8) | tail[last]
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    share = np.bincount(owner, again, minlength=len(texts)) / np.maximum(n_words, 1)
    features = np.concatenate([(words >> np.uint64(64 - _WORD_BITS)).astype(np.int64), _ENDINGS + endings])
    keys = np.unique(np.concatenate([owner, owner]) * N_FEATURES + features)
    keys = np.concatenate([keys, np.arange(len(texts)) * N_FEATURES + _REPEATS + (share * 15.99).astype(np.int64)])
    return keys // N_FEATURES, keys % N_FEATURES


@dataclass(frozen=True)
class LinearModel:
    """Weights of the features that matter and a bias; scores are log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        out = np.zeros(N_FEATURES, dtype=np.float32)
        out[self.features] = self.weights
        return out


def fit(owner: np.ndarray, feature: np.ndarray, label: np.ndarray, rounds: int = 150) -> LinearModel:
    """Logistic regression of 0/1 labels; with one class only, the prior alone decides."""
    n, positive = len(label), float(label.sum())
    bias = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    if positive in (0.0, float(n)):
        return LinearModel(np.zeros(0, dtype=np.int64), np.zeros(0), bias)
    documents = np.bincount(feature, minlength=N_FEATURES)
    inside = np.bincount(feature, label[owner], minlength=N_FEATURES)
    share = documents / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / positive + 1 / (n - positive)))
    clear = np.abs(inside / positive - (documents - inside) / (n - positive)) > 4.5 * spread
    chosen = np.flatnonzero(clear & (documents >= 5))
    column = np.full(N_FEATURES, -1)
    column[chosen] = np.arange(len(chosen))
    owner, feature = owner[column[feature] >= 0], column[feature[column[feature] >= 0]]
    weights, squares, bias_squares = np.zeros(len(chosen)), np.zeros(len(chosen)), 0.0
    for _ in range(rounds):
        score = np.bincount(owner, weights[feature], minlength=n) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
        slope = np.bincount(feature, error[owner], minlength=len(chosen)) / n + 1e-4 * weights
        squares += slope**2
        weights -= 0.3 * slope / (np.sqrt(squares) + 1e-8)
        bias_squares += error.mean() ** 2
        bias -= 0.3 * error.mean() / (np.sqrt(bias_squares) + 1e-8)
    return LinearModel(chosen, weights, float(bias))


def score_texts(texts: Sequence[bytes], tables: Sequence[np.ndarray], biases: Sequence[float]) -> np.ndarray:
    """Log-odds of each lower-case text (rows) under each model (columns)."""
    out = np.empty((len(texts), len(tables)))
    for begin, end in chunks(texts):
        owner, feature = chunk_features(texts[begin:end])
        for k, (table, bias) in enumerate(zip(tables, biases, strict=True)):
            out[begin:end, k] = np.bincount(owner, table[feature], minlength=end - begin) + bias
    return out


def is_training_row(id_column: str) -> F.Column:
    """True for the half of the ids that models may be fitted to; the rest is held out."""
    return F.pmod(F.xxhash64(F.col(id_column), F.lit(1)), F.lit(2)) == 0


def fit_models(
    documents: DataFrame, labels: DataFrame, targets: Sequence[str], max_documents: int = MAX_TRAINING_DOCUMENTS
) -> list[LinearModel]:
    """One model for each 0/1 column of ``labels`` (doc_id and the targets).

    Fits to at most ``max_documents`` labelled documents, the first by a hash
    of their id among the training half. Rows with a null id or label are left
    out, as are further labels of the same document.
    """
    known = labels.select("doc_id", *targets).dropna().where(is_training_row("doc_id"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", *targets).limit(max_documents).dropDuplicates(["doc_id"])
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [(t or b"").lower() for t in batch["text"]]
            for begin, end in chunks(data):
                owner, feature = chunk_features(data[begin:end])
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], np.arange(1, end - begin))
                part = batch.iloc[begin:end]
                packed = [x.astype(np.int32).tobytes() for x in np.split(feature[order], cuts)]
                yield pd.DataFrame({"doc_id": part["doc_id"], "features": packed} | {t: part[t] for t in targets})

    schema = "doc_id long, features binary, " + ", ".join(f"{t} double" for t in targets)
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[F.col(t).cast("double").alias(t) for t in targets])
    found = rows.mapInPandas(features, schema).toPandas().sort_values("doc_id").reset_index(drop=True)
    lists = [np.frombuffer(x, dtype=np.int32) for x in found["features"]]
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    feature = np.concatenate([np.zeros(0, dtype=np.int32), *lists]).astype(np.int64)
    return [fit(owner, feature, found[t].to_numpy(dtype=float)) for t in targets]


__all__ = ["LinearModel", "fit_models", "is_training_row", "score_texts", "text_bytes"]
