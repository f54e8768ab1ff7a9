"""Grouping the spellings of a word: each form points to a much more frequent one, one edit away.

Two words that differ by one inserted, deleted or replaced character have almost
the same letters: their letter counts differ by 1 in one or two places. So words
are points in the space of letter counts, and partners are found by range
searches in k-d trees, for each pair of lengths that one edit can join. A search
leaves out every box that would take more than the one letter added and the one
taken away. Only the few words it reaches are compared letter by letter.

One shallow tree for each length, grown on a sample, deals the words out to
tasks. It decides where words meet, never which are compared: a search visits
every cell that it can reach. Within a cell the tree is grown further as the
search goes down.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.runtime import DEFAULT_BROADCAST_ROWS, lookup_side, materialize, row_count_at_most

# Letters are counted by their code point modulo this number; a-z stay apart.
LETTERS = 32
# The shallow trees are grown on at most this many words, until a cell should hold so many.
SAMPLED_WORDS = 100_000
CELL_WORDS = 5_000
# The search compares words once this few are left in a box.
BOX_WORDS = 12

# What a row does in a cell: it lives there, or it visits in search of words of its length, or one longer.
MEMBER, SAME_LENGTH, SHORTER = 0, 1, 2


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the words, and where each word begins, with the end appended."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return points, np.cumsum([0] + [len(w) for w in words])


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts for each word."""
    points, begins = code_points(words)
    owner = np.repeat(np.arange(len(words)), np.diff(begins))
    return np.bincount(owner * LETTERS + points % LETTERS, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.int16)


def best_split(vectors: np.ndarray) -> tuple[int, int] | None:
    """(letter, most) that parts the vectors most evenly into counts up to ``most`` and above; None if all are equal."""
    letter = int(np.argmax(vectors.var(axis=0)))
    column = vectors[:, letter]
    low, high = int(column.min()), int(column.max())
    if low == high:
        return None
    options = range(low, high)
    return letter, min(options, key=lambda most: abs(2 * np.count_nonzero(column <= most) - len(column)))


@dataclass
class Searchers:
    """Words on their way down a tree, with the letters that they would have to gain and lose to enter the box."""

    rows: np.ndarray
    gained: np.ndarray
    lost: np.ndarray

    def enter(self, vectors: np.ndarray, gains: np.ndarray, losses: np.ndarray, letter: int, low: int, high: int, most: int) -> tuple[Searchers, Searchers]:
        """The searchers that can reach the two halves of a box whose count of ``letter`` lies between low and high."""
        count = vectors[self.rows, letter]
        lost = self.lost + np.maximum(count - most, 0) - np.maximum(count - high, 0)
        gained = self.gained + np.maximum(most + 1 - count, 0) - np.maximum(low - count, 0)
        left, right = lost <= losses[self.rows], gained <= gains[self.rows]
        return (
            Searchers(self.rows[left], self.gained[left], lost[left]),
            Searchers(self.rows[right], gained[right], self.lost[right]),
        )


def everyone(n: int) -> Searchers:
    return Searchers(np.arange(n), np.zeros(n, np.int16), np.zeros(n, np.int16))


def grow(vectors: np.ndarray, most_words: float) -> tuple | None:
    """A tree of (letter, most, left, right) whose leaves (None) hold about ``most_words`` of the vectors."""
    split = best_split(vectors) if len(vectors) > most_words else None
    if split is None:
        return None
    left = vectors[:, split[0]] <= split[1]
    return *split, grow(vectors[left], most_words), grow(vectors[~left], most_words)


def cells(tree: tuple | None, vectors: np.ndarray, gains: int, losses: int) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, rows) for each leaf that vectors can reach by gaining and losing so many letters."""
    n = len(vectors)
    limits = np.full(n, gains, np.int16), np.full(n, losses, np.int16)
    top = np.iinfo(np.int16).max // 2
    stack = [(tree, 1, everyone(n), np.zeros(LETTERS, int), np.full(LETTERS, top))]
    while stack:
        node, cell, searchers, low, high = stack.pop()
        if not len(searchers.rows):
            continue
        if node is None:
            yield cell, searchers.rows
            continue
        letter, most, *halves = node
        left, right = searchers.enter(vectors, *limits, letter, low[letter], high[letter], most)
        below, above = high.copy(), low.copy()
        below[letter], above[letter] = most, most + 1
        stack.append((halves[0], 2 * cell, left, low, below))
        stack.append((halves[1], 2 * cell + 1, right, above, high))


def one_edit_apart(points: np.ndarray, begins: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words a and b, of equal length or b one longer, differ by exactly one edit."""
    length = np.diff(begins)
    size, longer = length[a], length[b] - length[a]
    ahead, behind = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for agreed, from_end in ((ahead, False), (behind, True)):
        alive = np.flatnonzero(size > 0)
        while len(alive):
            at = agreed[alive]
            x, y = a[alive], b[alive]
            i = begins[x + 1] - 1 - at if from_end else begins[x] + at
            j = begins[y + 1] - 1 - at if from_end else begins[y] + at
            alive = alive[points[i] == points[j]]
            agreed[alive] += 1
            alive = alive[agreed[alive] < size[alive]]
    # What agrees from both ends leaves out one letter of b, and in words of equal length one of a.
    return np.where(longer == 1, ahead + behind >= size, ahead + behind == size - 1)


def near_words(words: list[str], roles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (searcher, member) of words in one cell that are one edit apart."""
    vectors = letter_counts(words)
    points, begins = code_points(words)
    gains, losses = np.ones(len(words), np.int16), (roles != SHORTER).astype(np.int16)
    top = np.iinfo(np.int16).max // 2
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    stack = [(np.flatnonzero(roles == MEMBER), everyone(len(words)), np.zeros(LETTERS, int), np.full(LETTERS, top))]
    while stack:
        members, searchers, low, high = stack.pop()
        if not len(members) or not len(searchers.rows):
            continue
        split = best_split(vectors[members]) if len(members) > BOX_WORDS else None
        if split is None:
            # Blocks of searchers bound the memory where many words have the same letters.
            for block in np.array_split(searchers.rows, 1 + len(searchers.rows) * len(members) // 1_000_000):
                a, b = np.repeat(block, len(members)), np.tile(members, len(block))
                close = np.abs(vectors[a] - vectors[b]).sum(axis=1) <= 2
                a, b = a[close], b[close]
                near = one_edit_apart(points, begins, a, b)
                found.append((a[near], b[near]))
            continue
        letter, most = split
        left, right = searchers.enter(vectors, gains, losses, letter, low[letter], high[letter], most)
        below, above = high.copy(), low.copy()
        below[letter], above[letter] = most, most + 1
        under = vectors[members, letter] <= most
        stack.append((members[under], left, low, below))
        stack.append((members[~under], right, above, high))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _dealt(words: DataFrame, trees: dict[int, tuple | None]) -> DataFrame:
    """Each word once in its own cell, and as a visitor in every other cell where it may have partners."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for length, group in batch.groupby(batch["word"].str.len()):
                vectors = letter_counts(group["word"].tolist())
                home = np.zeros(len(group), np.int64)
                for cell, rows in cells(trees.get(length), vectors, 0, 0):
                    home[rows] = cell
                    parts.append(group.iloc[rows].assign(length=length, cell=cell, role=MEMBER))
                for cell, rows in cells(trees.get(length), vectors, 1, 1):
                    parts.append(group.iloc[rows[home[rows] != cell]].assign(length=length, cell=cell, role=SAME_LENGTH))
                for cell, rows in cells(trees.get(length + 1), vectors, 1, 0):
                    parts.append(group.iloc[rows].assign(length=length + 1, cell=cell, role=SHORTER))
            if parts:
                yield pd.concat(parts)

    return words.mapInPandas(deal, "word string, n long, length int, cell long, role int")


def _partners(group: pd.DataFrame) -> pd.DataFrame:
    """Per word of a cell with partners in it: their number and the most frequent one (ties: the smallest)."""
    group = group.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    a, b = near_words(group["word"].tolist(), group["role"].to_numpy())
    # Words of one length are both searchers, so each finds the other. A longer partner does not search.
    shorter = group["role"].to_numpy()[a] == SHORTER
    a, b = np.concatenate([a, b[shorter]]), np.concatenate([b, a[shorter]])
    best = np.full(len(group), len(group))
    np.minimum.at(best, a, b)  # rows are in order of preference
    count = np.bincount(a, minlength=len(group))
    near = np.flatnonzero(count)
    return pd.DataFrame({"word": group["word"][near].to_numpy(), "n_near": count[near], "form": group["word"][best[near]].to_numpy(), "form_n": group["n"][best[near]].to_numpy()})


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: where following forms ends.

    Every step doubles the distance covered. A form is at least twice as
    frequent as its word, so chains are short and end.
    """
    ahead = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        fits = row_count_at_most(ahead, DEFAULT_BROADCAST_ROWS)
        onward = lookup_side(ahead.select(F.col("word").alias("root"), F.col("root").alias("further")), fits)
        moved = materialize(ahead.join(onward, "root", "left"))
        if moved.where("further is not null").isEmpty():
            return ahead
        ahead = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_forms(words: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for a table of distinct words and their counts ``n``.

    Words are near if they differ by one inserted, deleted or replaced code
    point; ``n_near`` counts them. ``form`` is the most frequent near word (ties:
    the smallest in code-point order) if it is at least twice as frequent, else
    null. ``root`` is where following forms ends, the word itself without a form.
    Rows whose word or count is null are left out; an empty table gives none.
    """
    words = materialize(words.select("word", F.col("n").cast("long")).where("word is not null and n is not null and word <> ''"))
    total = words.count()
    thinned = words.where(F.pmod(F.xxhash64("word"), F.lit(max(1, 2 * total // SAMPLED_WORDS))) == 0).limit(SAMPLED_WORDS)
    sample = [row["word"] for row in thinned.select("word").collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    share = CELL_WORDS * len(sample) / max(total, 1)
    trees = {length: grow(letter_counts(group), max(share, 2)) for length, group in by_length.items()}
    partners = _dealt(words, trees).groupBy("length", "cell").applyInPandas(_partners, "word string, n_near long, form string, form_n long")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), F.col("form")))
    near = partners.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))

    def if_form(column: str) -> Column:
        return F.when(F.col("best.form_n") >= 2 * F.col("n"), F.col(column))

    forms = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            if_form("best.form").alias("form"), if_form("best.form_n").alias("form_n"),
        )
    )
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def word_counts(documents: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the words in all texts, A-Z in lower case, that are long and frequent enough; a null text has none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = documents.select(F.explode(F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))).alias("word"))
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
