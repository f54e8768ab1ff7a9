"""Quality rules whose cutoffs keep false rejections of good documents within a stated risk.

Fixed rules reject texts that are very short or repeat themselves. Two
classifiers, for low quality and for toxicity, score every document; each
rejects from a cutoff that is chosen per stratum (language by default) on
labelled documents that the classifiers have not seen.

A cutoff is used only if an exact binomial test shows that it rejects at most
its share of ``risk`` among the good documents of its stratum. Cutoffs are tested from the most
lenient downward, stopping at the first that fails, so that only the number of
strata and rules needs a correction (Bonferroni). All stated risks then hold
together with probability 1 - ``error``. Strata with too few labelled documents
for any such statement share one cutoff, for which the risk holds over all of
them together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.hashing import chunks, mix, word_hashes
from shopfloor.llm.rows import keep_rows, row_key
from shopfloor.llm.text_classifier import LinearModel, fit_models, is_training_row, score_texts
from shopfloor.runtime import materialize

RULES = ("low_quality", "toxic")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Cutoffs on the log-odds scale, in steps of a quarter. None is below 0, where a
# document is as likely good as bad; above that the binomial test alone decides.
STEPS_PER_UNIT, LOWEST_STEP, HIGHEST_STEP = 4, 0, 60


def text_counts(texts: list[bytes]) -> np.ndarray:
    """The columns of COUNTS for each text."""
    out = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    for begin, end in chunks(texts):
        part = texts[begin:end]
        data = np.frombuffer(b" ".join(part) + b" ", dtype=np.uint8)
        ends = np.cumsum([len(t) + 1 for t in part])
        starts = np.concatenate([[0], ends[:-1]])
        out[begin:end, 1] = np.add.reduceat((~_SPACE[data] & ((data & 0xC0) != 0x80)).astype(np.int64), starts)
        out[begin:end, 2] = np.add.reduceat(_SYMBOL[data].astype(np.int64), starts)
        words, begins = word_hashes(part)
        out[begin:end, 0] = np.diff(begins)
        owner = np.repeat(np.arange(len(part)), np.diff(begins))
        if len(words) > 2:
            whole = owner[:-2] == owner[2:]
            windows = words[:-2] + mix(words[1:-1] + np.uint64(1)) + mix(mix(words[2:] + np.uint64(2)))
            windows = np.where(whole, mix(windows + mix(owner[:-2].astype(np.uint64))), np.arange(len(whole), dtype=np.uint64))
            order = np.argsort(windows)
            same = windows[order][1:] == windows[order][:-1]
            found = np.zeros(len(windows), dtype=bool)
            found[order[1:][same]] = True
            found[order[:-1][same]] = True
            found &= whole
            covered = np.zeros(len(words), dtype=bool)
            for shift in range(3):
                covered[shift : shift + len(found)] |= found
            out[begin:end, 4] = np.bincount(owner, covered, minlength=len(part)).astype(np.int64)
        for i, text in enumerate(part, begin):
            lines = [x for x in text.split(b"\n") if x.strip()]
            out[i, 3] = len(lines) - len(set(lines))
    return out


def score_documents(documents: DataFrame, models: list[LinearModel], stratum: str) -> DataFrame:
    """Counts and classifier scores of every document, in one pass over the texts."""
    schema = "doc_id long, text_hash long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS) + ", " + ", ".join(f"{r}_score double" for r in RULES)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, biases = [m.table() for m in models], [m.bias for m in models]
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            out = batch[["doc_id", "text_hash", "stratum"]].copy()
            out[list(COUNTS)] = text_counts(texts)
            out[[f"{r}_score" for r in RULES]] = score_texts([t.lower() for t in texts], tables, biases)
            yield out

    rows = documents.select(
        row_key().alias("row"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.col("text").cast("binary").alias("text"),
    ).select("row.*", "stratum", "text")
    return rows.mapInPandas(score, schema)


def binomial_tail(n: int, k: int, rate: float) -> float:
    """P(X <= k) for X ~ Binomial(n, rate), exactly summed in logarithms."""
    if k >= n:
        return 1.0
    i = np.arange(k + 1)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    logs = log_factorial[n] - log_factorial[i] - log_factorial[n - i] + i * math.log(rate) + (n - i) * math.log1p(-rate)
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum()))


def certified_cutoff(step: np.ndarray, count: np.ndarray, risk: float, error: float) -> float:
    """The lowest cutoff whose false rejection rate is shown to be at most ``risk``.

    ``count`` good documents have a score of ``step`` / STEPS_PER_UNIT or up to
    one step more. Without such a cutoff the answer is infinity.
    """
    total, cutoff = int(count.sum()), math.inf
    for s in range(HIGHEST_STEP, LOWEST_STEP - 1, -1):
        if binomial_tail(total, int(count[step >= s].sum()), risk) > error:
            break
        cutoff = s / STEPS_PER_UNIT
    return cutoff


def own_strata(totals: dict[str, int], n_good: int, risk: float, error: float) -> list[str]:
    """The strata with good documents enough for cutoffs of their own; all others are pooled.

    ``n_good`` counts the good documents of all strata. If the pool has too few, the smallest of the larger strata join it.
    """
    own = sorted(totals, key=lambda s: (-totals[s], s))
    while own:
        rest = n_good - sum(totals[s] for s in own)
        sizes = [totals[own[-1]], *([rest] if rest else [])]
        tests = len(RULES) * (len(own) + bool(rest))
        if all(binomial_tail(n, 0, risk / len(RULES)) <= error / tests for n in sizes):
            break
        own.pop()
    return own


def choose_cutoffs(scored: DataFrame, labels: DataFrame, risk: float, error: float) -> tuple[DataFrame, list[str]]:
    """(stratum, rule, cutoff) from the good documents among the held-out labels, and the strata with cutoffs of their own.

    The pool of all other strata has a null stratum.
    """
    good = labels.where("quality = 1 and toxic = 0").where(~is_training_row("doc_id")).select("doc_id").distinct()
    held = scored.join(good, "doc_id")
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"{r}_score").alias("score")) for r in RULES])).alias("r")
    bins = held.select("stratum", rules).groupBy(
        "stratum", "r.rule", F.least(F.floor(F.col("r.score") * STEPS_PER_UNIT), F.lit(HIGHEST_STEP)).alias("step")
    ).count()
    bins = materialize(bins)
    totals = bins.where(F.col("rule") == RULES[0]).groupBy("stratum").agg(F.sum("count").alias("n"))
    n_good = totals.agg(F.sum("n")).first()[0] or 0
    # No smaller stratum can have a cutoff of its own.
    least = math.log(error / len(RULES)) / math.log1p(-risk / len(RULES))
    own = own_strata({r.stratum: r.n for r in totals.where(F.col("n") >= least).collect()}, n_good, risk, error)
    bins = bins.withColumn("stratum", F.when(F.col("stratum").isin(own), F.col("stratum")))
    tests = max(1, bins.select("stratum", "rule").distinct().count())

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        cutoff = certified_cutoff(part["step"].to_numpy(), part["count"].to_numpy(), risk / len(RULES), error / tests)
        return pd.DataFrame({"stratum": part["stratum"][:1], "rule": part["rule"][:1], "cutoff": [cutoff]})

    return bins.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff double"), own


def quality_verdicts(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Counts, rule results and the verdict ``kept`` for every document row.

    A null or empty text has no words and fails the fixed rules. Rows that
    repeat a doc_id are judged each by its own text. Other columns of the input
    are ignored; a null stratum is a stratum of its own.
    """
    models = fit_models(
        documents,
        labels.select("doc_id", (F.lit(1) - F.col("quality")).alias("low_quality"), F.col("toxic")),
        RULES,
    )
    scored = materialize(score_documents(documents, models, stratum))
    cutoffs, own = choose_cutoffs(scored, labels, risk, error)
    cutoffs = cutoffs.groupBy(F.col("stratum").alias("own_stratum")).agg(
        *[F.min(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"{r}_cutoff") for r in RULES]
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    stratum_key = F.when(F.col("stratum").isin(own), F.col("stratum"))
    scored = scored.join(F.broadcast(cutoffs), stratum_key.eqNullSafe(F.col("own_stratum")), "left").drop("own_stratum")
    scored = scored.withColumn("base_failed", failed)
    for rule in RULES:
        scored = scored.withColumn(f"{rule}_failed", F.coalesce(F.col(f"{rule}_score") >= F.col(f"{rule}_cutoff"), F.lit(False)))
    return scored.withColumn("kept", ~(F.col("base_failed") | F.col("low_quality_failed") | F.col("toxic_failed")))


def drop_rejected(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their columns unchanged."""
    rejected = quality_verdicts(documents, labels).where(~F.col("kept"))
    return keep_rows(documents, rejected.select(F.struct("doc_id", "text_hash").alias("row")))
