"""Text-corpus operators against plain Python versions, on small made-up rows with odd cases."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopfloor.llm.decontamination import benchmark_hits, covered, drop_contaminated
from shopfloor.llm.jaccard_join import keep_one_of_each_group, near_duplicate_groups
from shopfloor.llm.license_rules import scan_licenses, signature_rules
from shopfloor.llm.line_templates import drop_boilerplate_lines
from shopfloor.llm.quality_rules import binomial_tail, certified_cutoff, choose_cutoffs, drop_rejected, own_strata, text_counts
from shopfloor.llm.reply_trees import format_conversations, learned_text, read_turns
from shopfloor.llm.secret_forest import candidates, judge, scan_secrets, train_forest
from shopfloor.llm.source_mixing import fit_rates
from shopfloor.llm.suffix_arrays import common_prefixes, sorted_suffixes, suffix_array
from shopfloor.llm.surrogates import anonymize, find_entities, surrogate

SCHEMA = "doc_id long, text string, row string, hits string"
WORDS = [f"{a}{b}" for a in ("al", "be", "co", "du", "él") for b in ("ra", "ti", "no", "ve", "x9")]


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))
    passage, original = prose(30), prose(120).split(" ")
    out = [prose(rng.randint(1, 150)) for _ in range(40)]
    out += [f"{prose(20)}\n{passage}\n{prose(20)}" for _ in range(12)]
    for i in range(40):
        changed = list(original)
        for _ in range(i % 4):
            changed[rng.randrange(120)] = rng.choice(WORDS)
        out.append(" ".join(changed))
    out += [out[3]] * 4 + ["", None, "  \n ", "one", "ONE", "one two three", "aaaa " * 200, None, "é" * 60, "é" * 61, prose(5000)]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicate_groups_match_all_pairs(documents, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, 4, 85).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = {r.doc_id for r in keep_one_of_each_group(documents, 4, 85).collect()}
    assert kept == {i for i, s in enumerate(sets) if group[i] == i}


def test_different_texts_stay_under_null_and_repeated_ids(spark):
    rows = [(i, f"{w} stands alone among all of these texts {w}") for i in (None, 7) for w in ("one", "two", "three")]
    kept = keep_one_of_each_group(spark.createDataFrame([*rows, (8, rows[0][1])], "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted({t for _, t in rows})


def _without_repeats(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[j : j + length] for j in range(len(data) - length + 1)]
        gone = {k for j, s in enumerate(strings) if s in seen for k in range(j, j + length)}
        seen.update(strings)
        out[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    return out


@pytest.mark.parametrize("depth", [8, 20, 50])
def test_suffixes_sorted_to_a_depth(depth):
    data = np.frombuffer(b"abcab" * 30 + b"x" * 70 + b"abcab" * 20, dtype=np.uint8)
    order, heads = sorted_suffixes(data, depth)
    begins = [data[i : i + depth].tobytes() for i in order]
    assert begins == sorted(begins) and sorted(order) == list(range(len(data)))
    assert heads.tolist() == [True] + [a != b for a, b in zip(begins, begins[1:])]


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_and_common_prefixes(seed):
    rng = np.random.default_rng(seed)
    data = rng.integers(0, 1 + seed % 3, rng.integers(1, 150)).astype(np.uint8)
    text = data.tobytes()
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    for i, length in enumerate(common_prefixes(data, order)[1:], 1):
        a, b = text[order[i - 1] :], text[order[i] :]
        assert length == next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))


def test_benchmark_hits_match_a_word_by_word_search(spark, documents, texts):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: pattern.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    items = [(1, texts[45].split("\n")[1].upper()), (2, "One!"), (3, None), (4, "..."), (5, "one two"), (11, texts[45])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        have, hit, found = words(text), set(), set()
        for item, content in items:
            w = words(content)
            for s in range(max(len(w) - 9, 1) if w else 0):
                for j in range(len(have) - len(w[s : s + 10]) + 1):
                    if have[j : j + len(w[s : s + 10])] == w[s : s + 10]:
                        hit.update(range(j, j + len(w[s : s + 10])))
                        found.add(str(item))
        expected[i] = (len(have), len(hit), found)
    hits = benchmark_hits(documents, benchmark).select("row.doc_id", "n_words", covered("hits").alias("n"), F.flatten("hits.items").alias("i"))
    assert {r.doc_id: (r.n_words, r.n, set(r.i)) for r in hits.collect()} == expected
    assert {r.doc_id for r in drop_contaminated(documents, benchmark).collect()} == {i for i, e in expected.items() if not e[1]}
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_boilerplate_is_dropped_and_copies_are_kept(spark):
    own = lambda i: f"line {chr(97 + i)} of its own that nobody else has {'z' * i}"
    rows = [(i, f"{own(i)}\nSee page {i} of the manual for help") for i in range(12)]
    rows += [(100 + i, "a whole text\nthat was copied often enough") for i in range(20)] + [(200, None), (201, "")]
    kept = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {i: (own(i) if i < 12 else text) for i, text in rows}


def test_boilerplate_is_dropped_beside_other_boilerplate_repeats_and_copies(spark):
    top, end = "Subscribe to our weekly letter", "All pages are made with care"
    own = lambda i: "\n".join(f"{w} {chr(97 + i)} stands only here {'z' * i}" for w in ("this", "that"))
    rows = [(i, f"{top}\n{own(i)}\n{top}\n{top}\n{end}") for i in range(20)] + [(100 + i, f"{top}\n{own(0)}\n{top}\n{top}\n{end}") for i in range(30)]
    kept = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {i: own(i if i < 20 else 0) for i, _ in rows}


def test_long_passages_of_two_documents_stay_in_one(spark):
    passage, short = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "stuvwxyz"), "a short line that two have"
    own = lambda i: "\n".join(f"{w} text number {chr(97 + i)}" for w in ("first", "second", "third"))
    rows = [(i, f"{own(i)}\n{passage}\n{short}") for i in (1, 2, 2)]
    kept = [r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len({t for t in kept if passage in t}) == 1 and len(set(kept)) == 2
    assert all(short in t for t in kept)


def test_text_counts():
    text = "a b c a b c\n\nx é#\nx é#\n $"
    assert text_counts([text.encode(), b"", b"one"]).tolist() == [[11, 13, 3, 1, 6], [0, 0, 0, 0, 0], [1, 3, 0, 0, 0]]


def test_cutoffs_keep_the_stated_risk():
    assert binomial_tail(10, 0, 0.1) == pytest.approx(0.9**10)
    assert binomial_tail(5, 5, 0.1) == 1.0
    assert certified_cutoff(np.array([0]), np.array([20]), 0.05, 0.05) == float("inf")
    assert certified_cutoff(np.array([0, 20]), np.array([1000, 100]), 0.05, 0.05) == 21 / 4
    assert certified_cutoff(np.array([-9]), np.array([1000]), 0.05, 0.05) == 0.0


def test_strata_with_few_labels_share_a_cutoff(spark):
    assert own_strata({"a": 2000, "b": 900, "c": 300}, 3260, 0.05, 0.05) == ["a", "b"]
    assert own_strata({"a": 2000, "b": 900}, 2900, 0.05, 0.05) == ["a", "b"]
    scored = spark.range(8000).selectExpr("id as doc_id", "if(id % 20 = 0, 'few', 'many') as stratum", "-3D as low_quality_score", "-3D as toxic_score")
    labels = scored.where("doc_id % 20 <> 0 or doc_id < 2000").selectExpr("doc_id", "1 as quality", "0 as toxic")
    cutoffs, own = choose_cutoffs(scored, labels, 0.05, 0.05)
    assert own == [] and all(math.isfinite(r.cutoff) for r in cutoffs.collect())


def test_quality_rules_work_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    documents = documents.withColumn("lang", F.lit(None).cast("string"))
    assert drop_rejected(documents, labels).columns == documents.columns
    assert drop_rejected(documents.limit(0), labels).count() == 0


def test_rates_reach_the_targets_and_leave_out_unwanted_domains(spark):
    rows = [(i, 100, float(i % 4 < 2), float(i % 4 == 2), float(i % 4 == 3)) for i in range(40)]
    mixed = fit_rates(spark.createDataFrame(rows, "doc_id long, tokens long, a double, b double, c double"), {"a": 0.8, "b": 0.2, "c": 0.0})
    rate = {r.doc_id % 4: r.rate for r in mixed.collect()}
    assert rate == pytest.approx({0: 1.6, 1: 1.6, 2: 0.8, 3: 0.0}, abs=0.01)


def test_only_documents_that_are_likely_unwanted_get_no_rate(spark, caplog):
    rows = [(i, 100, 1 - p, p) for i, p in enumerate([0.02, 0.05, 0.1, 0.3, 0.45, 0.7, 0.99] * 5)]
    data = spark.createDataFrame(rows, "doc_id long, tokens long, a double, b double")
    mixed = fit_rates(data, {"a": 1.0, "b": 0.0}).collect()
    assert all(r.rate > 0 for r in mixed if r.b < 0.5)
    share = sum(r.rate * r.b for r in mixed) / len(mixed)
    assert share == pytest.approx(0.184, abs=0.002)
    fit_rates(data.where("b < 0.1"), {"a": 0.5, "b": 0.5})
    assert "not reached" in caplog.text


def test_licenses_and_suppression(spark):
    rows = [(1, "Under the GNU Lesser General Public License 3. MIT  License; mit-license"), (2, None), (3, "no such thing")]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(b.label, b.start) for b in found[1].base] == [("mit", 8), ("mit", 10), ("gpl", 4)]
    assert {d.label for d in found[1].detections} == {"lgpl", "lgpl-3.0", "mit"}  # not the GPL, which the LGPL's name contains
    assert found[2].n_words == 0 and found[3].detections == []
    assert len(signature_rules()) > 300


def test_licenses_by_abbreviation_and_across_lines(spark):
    cases = {
        "licensed under the GPLv3": "gpl-3.0", "Released under the GNU GPL v2": "gpl-2.0", "published under the Expat license": "mit",
        "covered by: LGPL license": "lgpl", "distributed under AGPL": "agpl", "available under the GPL": "gpl",
        "All rights\nreserved": "all-rights-reserved", "placed in the public\ndomain": "public-domain",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert all(label in {d.label for d in found[i].detections} for i, label in enumerate(cases.values()))
    keywords = [(re.sub(r"\(([^()|]*)\)\?", "", pattern), keyword) for _, _, keyword, _, pattern in signature_rules()]
    assert all(f" {keyword}" in re.sub(r"[(|]", " ", f" {pattern}") for pattern, keyword in keywords)


def test_surrogates_keep_format_identity_and_distinctness(spark):
    # All entities are made up for this test.
    text = "Write to ann.b@mail.example.org or +1 (942) 555-3818, card 4111 1111 1111 1111, host 10.1.2.3, Mr. John Smith."
    rows = [(1, text), (2, "again ann.b@mail.example.org"), (3, None), (4, "version 1.2")]
    out = {r.doc_id: r for r in anonymize(spark.createDataFrame(rows, "doc_id long, text string"), b"key").collect()}
    assert [e.kind for e in out[1].entities] == ["email", "phone", "card", "ip", "name"]
    assert all(out[1].text[e.start : e.start + e.length] == e.surrogate for e in out[1].entities)
    assert out[1].entities[0].surrogate == out[2].entities[0].surrogate
    assert out[3].text is None and out[4].text == "version 1.2"
    assert len({surrogate("ssn", f"123-45-{i:04}", b"key") for i in range(2000)}) == 2000
    assert [k for _, _, k in find_entities(out[1].text)] == ["email", "phone", "card", "ip", "name"]


def test_reply_trees_round_trip(spark):
    # The template marks inside these texts are made up to test escaping.
    rows = [
        (1, 1, None, "user", "a </turn> \\<turn user>\n", 0.0),
        (1, 2, 1, "assistant", "low", 1.0),
        (1, 3, 1, "assistant", "\\\\</turn>\n\\", 2.0),
        (1, 4, 3, "us>er", None, 0.0),
        (1, 5, 4, "assistant", "end", None),
        (2, 1, 99, None, "", 0.0),
    ]
    done = format_conversations(spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double"))
    read = done.select("tree_id", read_turns(F.col("formatted")).alias("t"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    found = {r.tree_id: ([tuple(t) for t in r.t], r.l) for r in read.collect()}
    assert found[1] == ([(rows[0][3], rows[0][4]), (rows[2][3], rows[2][4]), ("us>er", ""), ("assistant", "end")], rows[2][4] + "end")
    assert found[2] == ([("", "")], "")


def test_forest_separates_held_out_findings(spark):
    # Random strings stand in for credentials; none is real.
    rng = random.Random(3)
    token = lambda: "".join(rng.choice("abcdefXYZ0123456789") for _ in range(24))
    rows = [(token(), "password=", "src/app", 1) for _ in range(80)] + [(token(), "commit ", "tests/a", 0) for _ in range(80)]
    data = spark.createDataFrame(rows, "candidate string, before string, path string, is_secret int").withColumn("n", F.crc32("candidate") % 2)
    judged = judge(train_forest(data.where("n = 0")), data.where("n = 1"))
    assert judged.where("(probability >= 0.5) = (is_secret = 1)").count() >= 0.95 * judged.count()


def test_short_passwords_and_later_places_are_judged(spark):
    # All credentials are made up for this test.
    rng = random.Random(4)
    token = lambda: "".join(rng.choice("abcdefXYZ0123456789") for _ in range(24))
    rows = [(token(), "password: ", "a", 1) for _ in range(80)] + [(token(), "commit ", "a", 0) for _ in range(80)]
    findings = spark.createDataFrame(rows, "candidate string, before string, path string, is_secret int")
    both = token()
    texts = [(1, 'password = "Winter2024!"', "a"), (2, f"commit {both} and later password: {both}", "a"), (3, "passwd=hunter2x.", "a"), (4, None, "a")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string")
    assert {(r.doc_id, r.candidate) for r in candidates(documents).collect()} == {(1, "Winter2024!"), (2, both), (3, "hunter2x")}
    found = {r.doc_id: r for r in scan_secrets(documents, findings).collect()}
    assert found[2].is_secret and found[2].times == 2 and found[2].before.endswith("password: ")


def test_no_key_leaves_a_first_name_unchanged():
    from shopfloor.llm.surrogates import FIRST_NAMES, surrogate

    for i in range(300):
        key = str(i).encode()
        for names in FIRST_NAMES.values():
            new = [surrogate("name", name, key) for name in names]
            assert all(a != b for a, b in zip(names, new)) and sorted(new) == sorted(names)


def test_licence_texts_are_recognised(spark):
    from shopfloor.llm.license_rules import scan_licenses

    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }
    documents = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in scan_licenses(documents).collect()}
    assert all(label in found[i] for i, label in enumerate(texts))


def test_findings_of_one_kind_rule_nothing_out(spark):
    # The credential is made up for this test.
    documents = spark.createDataFrame([(1, 'password = "Winter2024!"', "a")], "doc_id long, text string, source string")
    for rows in ([], [("abc123", "commit ", "a", 0)]):
        findings = spark.createDataFrame(rows, "candidate string, before string, path string, is_secret int")
        assert [(r.candidate, r.is_secret) for r in scan_secrets(documents, findings).collect()] == [("Winter2024!", True)]
    assert scan_secrets(documents.limit(0), findings).isEmpty()
