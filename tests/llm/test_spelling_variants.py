"""Spelling variants against a comparison of all pairs. All words are made up."""

import random

from shopfloor.llm import spelling_variants as S


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    near = {a: [b for b in counts if _one_edit(a, b)] for a in counts}
    form = {}
    for a in counts:
        best = min(near[a], key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 2 * counts[a] else None

    def root(a):
        return root(form[a]) if form[a] else a

    return {a: (counts[a], len(near[a]), form[a], counts.get(form[a]), root(a)) for a in counts}


def _found(df):
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in df.collect()}


def test_all_variants_are_found(spark, monkeypatch):
    pick = random.Random(5)
    counts = {"".join(pick.choice("abcé") for _ in range(pick.randint(1, 7))): pick.choice([1, 2, 4, 4, 9, 30]) for _ in range(1500)}
    words = spark.createDataFrame(list(counts.items()), "word string, n int")
    assert _found(S.spelling_forms(words)) == _expected(counts)
    # Small cells, so that most partners live in another one.
    monkeypatch.setattr(S, "CELL_WORDS", 20)
    assert _found(S.spelling_forms(words)) == _expected(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"aaaaa": 1, "aaaab": 2, "aaabb": 4, "aabbb": 8, "abbbb": 16, "bbbbb": 32}
    found = _found(S.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert {row[4] for row in found.values()} == {"bbbbb"}


def test_odd_rows(spark):
    rows = [("anagram", 3), ("gramana", 3), ("😀bcde", 9), ("abcde", 3), (None, 5), ("", 5), ("lonely", None)]
    found = _found(S.spelling_forms(spark.createDataFrame(rows, "word string, n long")))
    assert found["abcde"] == (3, 1, "😀bcde", 9, "😀bcde") and found["anagram"] == (3, 0, None, None, "anagram")
    assert len(found) == 4
    assert S.spelling_forms(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Color colOR, color-Farbe Farbe's"), (1, "farbe ÉCOLE École"), (2, None), (3, ""), (4, "x" * 200_000)]
    documents = spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id long, text string, word int")
    assert {tuple(r) for r in S.word_counts(documents).collect()} == {("color", 3), ("farbe", 3)}
