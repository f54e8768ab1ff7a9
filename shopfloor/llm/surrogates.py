"""Replacing personal data by keyed surrogates of the same kind and format.

Detected entities are e-mail addresses, phone numbers, card numbers, social
security numbers, IP addresses and people's names. A surrogate is the image of
the entity under a keyed permutation of all strings of its format: digits stay
digits, vowels stay vowels, upper case and script stay, a valid card number
stays valid, and a first name is exchanged within its gender and script. So
the same entity gets the same surrogate everywhere (coreference) and different
entities never share one. ``surrogate_collisions`` checks the latter on the
entities of a whole corpus, and ``anonymize`` refuses a key for which it fails.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common first names by gender and script, and titles that introduce a name.
FIRST_NAMES = {
    ("female", "latin"): "Anna Maria Laura Julia Emma Sophie Clara Elena Carmen Lucia Marie Claire Camille Hannah Sarah Emily Jessica Linda Susan Karen".split(),
    ("male", "latin"): "John James Robert Michael David Thomas Peter Paul Daniel Martin Hans Stefan Jean Pierre Louis Carlos Juan Pedro Luis Miguel".split(),
    ("female", "cyrillic"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    ("male", "cyrillic"): "Иван Пётр Алексей Дмитрий Сергей Андрей Михаил Николай".split(),
}
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora Г-н Г-жа".split()

# Letters and digits that may stand for one another.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóúàèùâêîôûäëïöü", "ÁÉÍÓÚÀÈÙÂÊÎÔÛÄËÏÖÜ", "çñ", "ÇÑ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
]
_CLASS = {c: a for a in ALPHABETS for c in a}
_NAME_LIST = {name: names for names in FIRST_NAMES.values() for name in names}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SURNAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+"
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}(?!\w))"
    rf"|(?P<ip>(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\w]|\.\d))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|[-.]\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w))"
    rf"|(?P<name>(?<!\w)(?:(?:{'|'.join(TITLES)})\.? (?:{_SURNAME} )?{_SURNAME}|(?:{'|'.join(_NAME_LIST)}) {_SURNAME})(?!\w))"
)
# No entity is possible in a text without any of these.
_HINT = re.compile(rf"\d|@|{'|'.join(TITLES)}|(?:{'|'.join(_NAME_LIST)}) ")


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key, digest_size=16).digest(), "big")


def permute(digits: Sequence[int], sizes: Sequence[int], key: bytes, purpose: str) -> list[int]:
    """A keyed permutation of the mixed-radix numbers with the given digit sizes.

    Each round shifts every digit by an amount that follows from all the
    others, which can be undone in reverse order, so no two inputs meet.
    """
    out = list(digits)
    for turn in range(3):
        for i, size in enumerate(sizes):
            out[i] = (out[i] + _number(key, purpose, turn, i, tuple(sizes), out[:i], out[i + 1 :])) % size
    return out


def _letters(text: str, key: bytes, purpose: str) -> str:
    """Permute the characters that belong to an alphabet; all others stay."""
    places = [i for i, c in enumerate(text) if c in _CLASS]
    sets = [_CLASS[text[i]] for i in places]
    rest = "".join("" if c in _CLASS else c for c in text)
    moved = permute([a.index(text[i]) for i, a in zip(places, sets, strict=True)], [len(a) for a in sets], key, f"{purpose} {rest}")
    out = list(text)
    for i, a, d in zip(places, sets, moved, strict=True):
        out[i] = a[d]
    return "".join(out)


def _check_digit(digits: Sequence[int]) -> int:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(reversed(digits)))
    return -total % 10


def _fill(pattern: str, digits: Sequence[int]) -> str:
    left = iter(digits)
    return "".join(str(next(left)) if c.isdigit() else c for c in pattern)


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The replacement of an entity, in the same format."""
    if kind == "email":
        name, dot, top = entity.rpartition(".")
        return _letters(name.lower(), key, kind) + dot + top
    if kind == "ip":
        return ".".join(map(str, permute([int(x) for x in entity.split(".")], [256] * 4, key, kind)))
    if kind == "name":
        words = entity.split(" ")
        for i, word in enumerate(words):
            if names := _NAME_LIST.get(word):
                # At least one place on, so that no name stays as it is.
                step = 1 + _number(key, kind, names[0]) % (len(names) - 1)
                words[i] = names[(names.index(word) + step) % len(names)]
            elif word.rstrip(".") not in TITLES:
                words[i] = _letters(word, key, kind)
        return " ".join(words)
    digits = [int(c) for c in entity if c.isdigit()]
    if kind == "card":
        off = (digits[-1] - _check_digit(digits[:-1])) % 10
        body = permute(digits[:-1], [10] * (len(digits) - 1), key, kind)
        return _fill(entity, [*body, (_check_digit(body) + off) % 10])
    fixed = len(re.match(r"\+?(\d*)", entity)[1]) if entity.startswith("+") else 0
    return _fill(entity, digits[:fixed] + permute(digits[fixed:], [10] * (len(digits) - fixed), key, kind))


def canonical(kind: str, entity: str) -> str:
    """One spelling for all spellings of an entity: digits of numbers, lower case of addresses."""
    if kind in ("card", "ssn", "phone"):
        return re.sub(r"\D", "", entity)
    return entity.lower() if kind == "email" else entity


def find_entities(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every entity, in order."""
    if not text or not _HINT.search(text):
        return []
    return [(m.start(), m.end(), m.lastgroup) for m in ENTITY.finditer(text)]


def replace_entities(documents: DataFrame, key: bytes) -> DataFrame:
    """doc_id, the text with surrogates, and ``entities`` (kind, start, length in the new text, and the surrogate)."""

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, entities = [], []
            for text in batch["text"]:
                parts, found, at, size = [], [], 0, 0
                for start, end, kind in find_entities(text):
                    new = surrogate(kind, text[start:end], key)
                    parts += [text[at:start], new]
                    size += start - at
                    found.append({"kind": kind, "start": size, "length": len(new), "surrogate": new})
                    at, size = end, size + len(new)
                texts.append("".join([*parts, text[at:]]) if found else text)
                entities.append(found)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "entities": entities})

    schema = "doc_id long, text string, entities array<struct<kind:string,start:int,length:int,surrogate:string>>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(replace, schema)


def surrogate_collisions(documents: DataFrame, key: bytes) -> DataFrame:
    """(kind, surrogate) that more than one entity of the corpus would get."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {(kind, text[a:b]) for text in batch["text"] for a, b, kind in find_entities(text)}
            rows = [(k, canonical(k, e), canonical(k, surrogate(k, e, key))) for k, e in found]
            yield pd.DataFrame(rows, columns=["kind", "entity", "surrogate"])

    rows = documents.select("text").mapInPandas(pairs, "kind string, entity string, surrogate string")
    return rows.distinct().groupBy("kind", "surrogate").count().where("count > 1").select("kind", "surrogate")


def anonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """``replace_entities`` with a key under which no two entities of the corpus get the same surrogate.

    If the key fails that check, keys derived from it are tried. Null texts stay
    null; texts without entities stay unchanged.
    """
    for attempt in range(8):
        tried = key if attempt == 0 else hashlib.blake2b(key, salt=bytes([attempt])).digest()
        if surrogate_collisions(documents, tried).isEmpty():
            return replace_entities(documents, tried)
    raise ValueError("no key keeps all entities apart")
