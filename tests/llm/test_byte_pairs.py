"""BPE encoding against the tiktoken library, and its exact round trip. All texts are made up."""

import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken

from shopfloor.llm import byte_pairs
from shopfloor.llm.byte_pairs import SPLIT_PATTERN, decode_tokens, encode_texts, read_ranks, replay_merges, text_encoder

RANK_FILES = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]


def _ranks(name):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _odd_texts():
    pick = random.Random(3)
    letters = list("abth in\n\t'sréü中文😀  1²½\x1c\x00") + [" the", "ing", "<|endoftext|>"]
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 50))) for _ in range(3000)]
    return texts + ["", "a" * 100_000, "ab" * 3000 + "=" * 5000, "".join(map(chr, range(0x3000)))]


@pytest.mark.parametrize("name", RANK_FILES)
def test_ids_are_those_of_the_tokenizer(name):
    ranks = _ranks(name)
    expected = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, ids in zip(_odd_texts(), text_encoder(ranks)(_odd_texts())):
        assert ids.tolist() == expected.encode_ordinary(text)


def test_a_new_pair_of_lower_rank_goes_before_the_rest():
    # After the first "ab", the pair "aba" comes before the second "ab" (made-up ranks).
    ranks = {bytes([i]): i for i in range(256)} | {b"aba": 300, b"ab": 400}
    assert replay_merges([b"abab"], ranks) == [b"".join(i.to_bytes(4, "little") for i in (300, ord("b")))]


def test_rows_come_back_with_their_bytes(spark):
    ranks = _ranks(RANK_FILES[0])
    texts = [(1, "Grüße 😀"), (1, "Grüße 😀"), (None, None), (2, ""), (3, "x " * 300_000)]
    documents = spark.createDataFrame([(i, t, b"other") for i, t in texts], "doc_id long, text string, token_ids binary")
    rows = decode_tokens(encode_texts(documents, ranks), ranks).collect()
    assert [(r["doc_id"], bytes(r["decoded"]).decode()) for r in rows] == [(i, t or "") for i, t in texts]
    assert rows[2]["token_ids"] == rows[3]["token_ids"] == []
    assert encode_texts(documents.limit(0), ranks).isEmpty()


def test_rows_are_handed_on_in_groups(monkeypatch):
    monkeypatch.setattr(byte_pairs, "GROUP_SIZE", 10)
    texts = pa.array(["abcd", None, "abcdef", "a", "", "x" * 30, "yz"])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    groups = [group.column("text").to_pylist() for group in byte_pairs._groups(batch, pc.binary_length(texts))]
    assert groups == [["abcd", None, "abcdef"], ["a", ""], ["x" * 30], ["yz"]]
    assert list(byte_pairs._groups(batch.slice(0, 0), pc.binary_length(texts.slice(0, 0)))) == []
