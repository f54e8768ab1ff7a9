"""Edited copies that are all too different are told apart without comparing each with each other."""

import random

import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm.jaccard_join import _deciding_keys, _finer_keys, _shared_keys, text_sets


def test_copies_with_many_edits_do_not_meet(spark):
    # Made-up words: 40 copies of one text, each with changes of its own, and a close copy of one of them.
    rng = random.Random(11)
    original = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = []
    for i in range(40):
        words = list(original)
        for place in rng.sample(range(400), 30):
            words[place] = f"own{i}x{place}"
        texts.append(" ".join(words))
    texts.append(texts[7] + " one more")

    members = [m.view(np.int64).tolist() for m in text_sets([t.encode() for t in texts], 4)]
    sets = spark.createDataFrame(list(enumerate(members)), "node long, members array<long>")
    keyed = _shared_keys(_finer_keys(sets, sets.select("node"), 85))
    assert keyed.select("node").distinct().count() == 41
    left = _deciding_keys(keyed, sets.select("node", F.col("node").alias("component")))
    assert {r.node for r in left.collect()} == {7, 40}
