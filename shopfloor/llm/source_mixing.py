"""Sampling rates that bring a corpus to target shares of its domains.

A document belongs to its domains softly: classifiers fitted to a labelled
table give each document the probabilities of being toxic, of low quality, or
good. Every document gets a nonnegative sampling rate, found by projected
gradient descent on a least-squares objective: the expected tokens of each
domain (rate x tokens x probability, summed over documents) should equal the
domain's share of the token budget.

A domain with a target of zero is left out: documents that more likely than not
belong to it may get the rate 0, and no others. What the others still hold of it
by their probabilities can't be avoided and is its real target.

The gradient of a document's rate depends only on its probabilities and on one
small vector for each iteration. So an iteration is one aggregate over a
compact table, the vectors gathered so far are all the state, and rates are
recomputed from them by any task.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.hashing import chunks, word_hashes
from shopfloor.llm.rows import free_name, row_key
from shopfloor.llm.text_classifier import fit_models, score_texts
from shopfloor.runtime import materialize

DOMAINS = ("good", "low_quality", "toxic")
TARGETS = {"good": 0.97, "low_quality": 0.03, "toxic": 0.0}
log = logging.getLogger(__name__)


def domain_posteriors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text_hash, tokens (words) and the probability of each domain, per document row."""
    models = fit_models(
        documents, labels.select("doc_id", (F.lit(1) - F.col("quality")).alias("low_quality"), "toxic"), ("low_quality", "toxic")
    )

    def posteriors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, biases = [m.table() for m in models], [m.bias for m in models]
        for batch in batches:
            texts = [(t or b"").lower() for t in batch["text"]]
            low, toxic = (1 / (1 + np.exp(-np.clip(score_texts(texts, tables, biases), -30, 30)))).T
            out = batch[["doc_id", "text_hash"]].copy()
            out["tokens"] = np.concatenate([np.zeros(0, int), *[np.diff(word_hashes(texts[a:b])[1]) for a, b in chunks(texts)]])
            out["good"], out["low_quality"], out["toxic"] = (1 - toxic) * (1 - low), (1 - toxic) * low, toxic
            yield out

    rows = documents.select(row_key().alias("row"), F.col("text").cast("binary").alias("text")).select("row.*", "text")
    schema = "doc_id long, text_hash long, tokens long, " + ", ".join(f"{d} double" for d in DOMAINS)
    return rows.mapInPandas(posteriors, schema)


def _rate(steps: Sequence[np.ndarray], domains: Sequence[str], least: Column) -> Column:
    """The rate after projected steps from 1: never below ``least`` after any of them."""
    rate = F.lit(1.0)
    if steps:
        vectors = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])

        def slope(v: Column) -> Column:
            return sum((v[i] * F.col(d) for i, d in enumerate(domains)), F.lit(0.0))

        rate = F.aggregate(vectors, rate, lambda r, v: F.greatest(least, r - slope(v)))
    return rate


def fit_rates(
    posteriors: DataFrame, targets: Mapping[str, float], budget: float = 1.0, tolerance: float = 1e-3,
    least_rate: float = 0.1,
) -> DataFrame:
    """``posteriors`` with a column ``rate``.

    ``targets`` gives each domain's share of the budget, itself stated in
    multiples of the corpus's tokens. Only documents that more likely than not
    belong to domains without a share can be left out; all others get
    ``least_rate`` or more, which may be 0. Residuals are weighed by the inverse
    second moments of the probabilities, for which a step length of 1 is safe.
    Steps end within ``tolerance`` of all targets, or when the objective no
    longer falls; the gap that then remains is logged as a warning.
    """
    domains = list(targets)
    unwanted = sum((F.col(d) for d in domains if not targets[d]), F.lit(0.0)) > 0.5
    least = F.when(unwanted, 0.0).otherwise(least_rate)
    stay = F.when(~unwanted, F.col("tokens"))
    unavoidable = [F.sum(stay * F.col(d)) / F.nullif(F.sum(stay), F.lit(0)) if not targets[d] else F.lit(0.0) for d in domains]
    pairs = [(a, b) for a in domains for b in domains]
    row = posteriors.agg(F.sum("tokens").alias("n"), *[F.sum(F.col("tokens") * F.col(a) * F.col(b)) for a, b in pairs], *unavoidable).first()
    total = float(row[0] or 0)
    if total == 0:
        return posteriors.withColumn("rate", F.lit(1.0))
    weight = np.linalg.pinv(np.array(row[1 : len(pairs) + 1], dtype=float).reshape(len(domains), -1) / total, rcond=1e-9)
    left_over = np.array([x or 0.0 for x in row[len(pairs) + 1 :]])
    shares = np.array([targets[d] for d in domains]) / (sum(targets.values()) or 1.0)
    goal = budget * (shares * (1 - left_over.sum()) + left_over)
    steps: list[np.ndarray] = []
    before = np.inf
    while True:
        reached = posteriors.select("*", _rate(steps, domains, least).alias("rate")).agg(
            *[F.sum(F.col("rate") * F.col("tokens") * F.col(d)) / total for d in domains]
        )
        residual = np.array(reached.first(), dtype=float) - goal
        if np.abs(residual).max() <= tolerance:
            break
        objective = residual @ weight @ residual
        if objective > 0.999 * before:
            log.warning("Target mix not reached; shares are off by %s", dict(zip(domains, residual.round(4).tolist(), strict=True)))
            break
        before = objective
        steps.append(weight @ residual)
    return posteriors.withColumn("rate", _rate(steps, domains, least))


def mix_documents(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float] | None = None) -> DataFrame:
    """The documents that have a positive rate, with the new column ``rate``.

    A document of rate 0 belongs more likely than not to domains that the
    targets leave out. Texts without words do not count towards the targets; they get a
    rate like others. An existing column ``rate`` is replaced.
    """
    rates = fit_rates(materialize(domain_posteriors(documents, labels)), targets or TARGETS)
    key = free_name(documents, "row_key")
    rates = rates.select(F.struct("doc_id", "text_hash").alias(key), F.col("rate").alias("rate")).dropDuplicates([key])
    rest = documents.drop("rate")
    return rest.withColumn(key, row_key()).join(rates.where("rate > 0"), key).drop(key)
