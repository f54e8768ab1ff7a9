"""Exact Jaccard join of word n-gram sets through parity sketches.

The hashes of a set's members are dealt over the parts of a sketch and joined
by XOR within each part. A member that only one of two sets has changes one
part at most, so the number of parts that differ never exceeds the symmetric
difference. Sets as similar as asked differ in at most ``d`` members, with
``d`` given by the largest size of their band; with more than ``d`` parts, at
least one part agrees (pigeonhole), and a join on parts finds every such pair.

The same holds for any ``d + 1`` parts taken in one order for all sets. So each
set is only looked up by the ``d + 1`` parts that fewest others have. An edit
gives its part a value that no other set has: a set with more than ``d`` such
parts has no partner and is not compared at all, and passages that many texts
share are left out. Parts found in one group only count as such edits too.

Sets that are equal count as one node. Candidates pass a second bound, the
Hamming distance of short bit sketches, and a third one by sketches as long as
their sets need, and are then verified on the sets themselves. Links serve to find groups, so a pair whose ends are already
connected needs no test. First each node is tested with a few hubs, one for
each key, which connects the bulk of every group at a cost linear in its size.
Then all candidate pairs that are still between different groups are tested.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopfloor.llm.components import connected_components
from shopfloor.llm.hashing import chunks, mix, shingle_hashes, word_hashes
from shopfloor.llm.rows import free_name, row_key
from shopfloor.runtime import lookup_side, materialize, row_count_at_most

SKETCH_LONGS = 16
# Marks in the lowest bits of a key.
ODD_BAND, EMPTY_PART = 1, 2
# Turns in which nodes are tested with hubs only; of a node's hubs that share most keys, the closest is tested.
HUB_TURNS = 3
HUBS = 10
# For nodes that are still between groups then, sketches have so many times the parts.
FINER = 4
# Broadcasts stay within some 40 MB: ids, sketches of 128 bytes, and set members of 8 bytes.
BROADCAST_NODES = 500_000
BROADCAST_SKETCHES = 250_000
BROADCAST_MEMBERS = 4_000_000


def size_bands(percent: int, top: int = 1 << 40) -> list[int]:
    """Upper sizes of the bands. A set's partners lie in its own band or the next."""
    bands, size = [], 1
    while size < top:
        bands.append(size)
        size = max(size + 1, math.ceil(size * 1.4), size * 100 // percent + 1)
    return bands


def most_different(total: int, percent: int) -> int:
    """Largest symmetric difference of two sets with ``total`` members together and enough similarity."""
    return (100 - percent) * total // (100 + percent)


def part_keys(members: np.ndarray, band: int, top: int, percent: int, finer: int = 1) -> tuple[np.ndarray, int]:
    """Keys of the sketch parts of one set in a band with sizes up to ``top``, and how many of them it may leave out.

    A few parts more than the pigeonhole needs make up for empty ones, which
    say nothing; only a set with still more empty parts adds keys for them. The
    lowest bit of a key tells odd bands from even ones, the next one empty parts.
    With ``finer`` parts, two edits less often fall on the same one.
    """
    least = most_different(2 * top, percent) + 1
    if least == 1:
        return np.zeros(0, dtype=np.uint64), 0
    parts = finer * least + 2 + least // 25
    place = ((members >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    order = np.argsort(place, kind="stable")
    filled, starts = np.unique(place[order], return_index=True)
    keys = mix(np.bitwise_xor.reduceat(mix(members[order]), starts) + mix(filled + np.uint64(band << 40)))
    keys &= ~np.uint64(EMPTY_PART | ODD_BAND)
    if len(filled) < least:
        empty = mix(np.setdiff1d(np.arange(parts, dtype=np.uint64), filled) + np.uint64((band << 40) + (1 << 39)))
        keys = np.concatenate([keys, empty & ~np.uint64(ODD_BAND) | np.uint64(EMPTY_PART)])
    largest = min(top, len(members) * 100 // percent)
    return keys | np.uint64(band & ODD_BAND), len(keys) - most_different(len(members) + largest, percent) - 1


def set_keys(members: np.ndarray, bands: list[int], percent: int, finer: int = 1) -> tuple[np.ndarray, list[int]]:
    """Keys in the set's own band, and in the next if a partner may lie there; how many may be left out in even and odd bands."""
    band = int(np.searchsorted(bands, len(members)))
    spares = [0, 0]
    keys, spares[band & ODD_BAND] = part_keys(members, band, bands[band], percent, finer)
    if len(members) * 100 >= percent * (bands[band] + 1):
        more, spares[band + 1 & ODD_BAND] = part_keys(members, band + 1, bands[band + 1], percent, finer)
        keys = np.concatenate([keys, more])
    return keys, spares


def bit_sketch(members: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """Parities of how many members fall on each of the sketch's bits; ``longs`` is a power of two."""
    bits = np.bincount((members & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def long_sketch(members: np.ndarray, percent: int) -> np.ndarray:
    """A sketch with 8 to 16 bits for each member that a similar set may lack or add.

    Few differences then fall on the same bit, so that nearly all pairs that are
    not similar enough differ in too many bits.
    """
    least = 8 * most_different(2 * len(members), percent) / 64
    return bit_sketch(members, 1 << max(0, math.ceil(math.log2(max(1, least)))))


def text_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text."""
    for begin, end in chunks(texts):
        hashes, begins = word_hashes(texts[begin:end])
        for i in range(end - begin):
            yield np.unique(shingle_hashes(hashes[begins[i] : begins[i + 1]], words))


def _hashed(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Document rows with their set's size and node (a hash of the whole set), and keys once for each node and task."""
    bands = size_bands(percent)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, keys, spares = [], [], [], []
            for members in text_sets([(t or b"").lower() for t in batch["text"]], words):
                node = int(mix(np.add.reduce(mix(members), keepdims=True) + np.uint64(len(members))).view(np.int64)[0]) if len(members) else None
                new = node is not None and node not in seen
                seen.add(node)
                sizes.append(len(members))
                nodes.append(node)
                own, spare = set_keys(members, bands, percent) if new else (np.zeros(0, dtype=np.uint64), [])
                keys.append(own.view(np.int64))
                spares.append(spare)
            # An explicit type: next to nulls, pandas would turn the 64-bit hashes into floats.
            yield batch[["doc_id", "text_hash"]].assign(n_shingles=sizes, node=pd.array(nodes, dtype="Int64"), keys=keys, spares=spares)

    rows = documents.select(row_key().alias("row"), F.col("text").cast("binary").alias("text")).select("row.*", "text")
    return rows.mapInPandas(hashed, "doc_id long, text_hash long, n_shingles long, node long, keys array<long>, spares array<int>")


def _sets(documents: DataFrame, owners: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, n, sketch, long_sketch, members) read from one document of each node."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(text_sets([(t or b"").lower() for t in batch["text"]], words))
            yield pd.DataFrame(
                {
                    "node": batch["node"],
                    "n": [len(s) for s in sets],
                    "sketch": [bit_sketch(s) for s in sets],
                    "long_sketch": [long_sketch(s, percent) for s in sets],
                    "members": [s.view(np.int64) for s in sets],
                }
            )

    fits = row_count_at_most(owners, BROADCAST_NODES)
    texts = documents.select(row_key().alias("row"), F.col("text").cast("binary").alias("text"))
    rows = texts.join(lookup_side(owners, fits), "row").select("node", "text")
    return rows.mapInPandas(read, "node long, n long, sketch array<long>, long_sketch array<long>, members array<long>")


def _sketch_distance() -> Column:
    """In how many bits ``sketch_a`` and ``sketch_b`` differ."""
    return reduce(add, [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_LONGS)])


def _sketch_tested(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with set sizes and the distance ``apart`` of their sketches, less those that these rule out."""
    fits = row_count_at_most(sketches, BROADCAST_SKETCHES)
    for x in ("a", "b"):
        side = sketches.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
        pairs = pairs.join(lookup_side(side, fits), x)
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    pairs = pairs.where(sizes).withColumn("apart", _sketch_distance()).drop("sketch_a", "sketch_b")
    return pairs.where((100 + percent) * F.col("apart") <= (100 - percent) * (F.col("n_a") + F.col("n_b")))


def _long_sketch_tested(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``pairs`` less those that their long sketches rule out.

    Sizes of similar sets differ so little that one sketch is at most twice as
    long as the other; its halves are then joined by XOR, which gives the sketch
    of half the length.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = sketches.select("node", "long_sketch").join(lookup_side(ends, row_count_at_most(ends, BROADCAST_NODES)), "node", "left_semi")
    known = materialize(known)
    fits = (known.agg(F.sum(F.size("long_sketch"))).first()[0] or 0) <= BROADCAST_MEMBERS
    tested = pairs
    for x in ("a", "b"):
        tested = tested.join(lookup_side(known.select(F.col("node").alias(x), F.col("long_sketch").alias(f"long_{x}")), fits), x)
    length = F.least(F.size("long_a"), F.size("long_b"))

    def halved(sketch: str) -> Column:
        halves = F.zip_with(F.slice(sketch, F.lit(1), length), F.slice(sketch, length + 1, length), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > length, halves).otherwise(F.col(sketch))

    bits = F.zip_with(halved("long_a"), halved("long_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return tested.where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select(pairs.columns)


def _similar(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The groups (group_a, group_b) of the pairs whose sets are similar enough.

    If the sets of the nodes ``a`` are small together, they are broadcast and each
    set of a node ``b`` is compared where it is read; otherwise both sets of each
    pair are brought together by a shuffle.
    """
    pair = ["a", "b", "n_a", "n_b", "group_a", "group_b"]
    first = near.select("a", "n_a").distinct()
    if (first.agg(F.sum("n_a")).first()[0] or 0) <= BROADCAST_MEMBERS:
        sides = {x: sets.select(F.col("node").alias(x), F.col("members").alias(f"members_{x}")) for x in ("a", "b")}
        known = sides["a"].join(F.broadcast(first.select("a")), "a", "left_semi").dropDuplicates(["a"])
        both = sides["b"].join(lookup_side(near, row_count_at_most(near, BROADCAST_NODES)), "b").join(F.broadcast(known), "a")
    else:
        ends = near.select("*", F.explode(F.array("a", "b")).alias("node"))
        members = sets.select("node", "members").join(lookup_side(ends, row_count_at_most(ends, BROADCAST_NODES)), "node")
        both = members.groupBy(*pair).agg(
            *[F.first(F.when(F.col("node") == F.col(x), F.col("members")), ignorenulls=True).alias(f"members_{x}") for x in ("a", "b")]
        )
    total, shared = F.col("n_a") + F.col("n_b"), F.size(F.array_intersect("members_a", "members_b"))
    return both.where(100 * shared >= percent * (total - shared)).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))


def _shared_keys(hashed: DataFrame) -> DataFrame:
    """(key, node, spare) of all keys that several nodes have; ``spare`` is how many of the node's keys in that band may be left out."""
    by_key = Window.partitionBy("key")
    keyed = hashed.select("node", F.explode("keys").alias("key"))
    keyed = keyed.withColumn("low", F.min("node").over(by_key)).withColumn("high", F.max("node").over(by_key))
    keyed = keyed.where("low < high").select("key", "node").distinct()
    spares = hashed.where(F.size("spares") > 0).select("node", "spares").dropDuplicates(["node"])
    spare = F.get("spares", F.col("key").bitwiseAND(F.lit(ODD_BAND)).cast("int"))
    return materialize(keyed.join(spares, "node").select("key", "node", spare.alias("spare")))


def _finer_keys(sets: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(node, keys, spares) of sketches with more parts, for some of the nodes."""
    bands = size_bands(percent)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [set_keys(np.asarray(m, dtype=np.int64).view(np.uint64), bands, percent, FINER) for m in batch["members"]]
            yield pd.DataFrame({"node": batch["node"], "keys": [k.view(np.int64) for k, _ in found], "spares": [s for _, s in found]})

    some = sets.select("node", "members").join(lookup_side(nodes, row_count_at_most(nodes, BROADCAST_NODES)), "node", "left_semi")
    return materialize(some.mapInPandas(read, "node long, keys array<long>, spares array<int>"))


def _deciding_keys(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, node, component) of the keys by which nodes of different components have to meet.

    ``keyed`` is (key, node, spare). Of its keys in a band, a node leaves out the
    ``spare`` most frequent ones, empty parts first. Keys of one component only
    come last in that order and link nothing, so they need not be ranked.
    """
    rows = keyed.join(lookup_side(groups, row_count_at_most(groups, BROADCAST_NODES)), "node")
    spread = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("nodes"))
    rows = rows.join(spread.where("low < high").select("key", "nodes"), "key")
    empty, odd = (F.col("key").bitwiseAND(F.lit(mark)) for mark in (EMPTY_PART, ODD_BAND))
    frequent = Window.partitionBy("node", odd).orderBy(empty.desc(), F.desc("nodes"), "key")
    rows = rows.withColumn("place", F.row_number().over(frequent)).where("place > spare")
    return rows.select("key", "node", "component")


def _hub_pairs(grouped: DataFrame, turn: int) -> DataFrame:
    """Each node (b) with the few hubs (a) that share most keys with it; every key has one hub for each turn."""
    hub = F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("hub")
    near = grouped.join(grouped.groupBy("key").agg(hub), "key").where("hub.component <> component")
    ends = [F.col("hub.node").alias("a"), F.col("node").alias("b"), F.col("hub.component").alias("group_a"), F.col("component").alias("group_b")]
    near = near.groupBy(*ends).agg(F.count("*").alias("shared"))
    best = Window.partitionBy("b").orderBy(F.desc("shared"), "a")
    return near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= HUBS).drop("shared", "place")


def _pairs_between_groups(grouped: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a key but not a component, with their components; once for each such key.

    Most pairs end inside the join, by their sizes or the distance of their sketches.
    """
    some = sketches.select("node", F.col("n").cast("double").alias("n"), "sketch")
    some = materialize(some.join(grouped.select("node").distinct(), "node", "left_semi"))
    rows = grouped.join(lookup_side(some, row_count_at_most(some, BROADCAST_SKETCHES)), "node")
    left, right = (
        rows.select("key", F.col("node").alias(x), F.col("component").alias(f"group_{x}"), F.col("n").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"))
        for x in ("a", "b")
    )
    sizes = 100.0 * F.least("size_a", "size_b") >= float(percent) * F.greatest("size_a", "size_b")
    near = (100.0 + percent) * _sketch_distance() <= (100.0 - percent) * (F.col("size_a") + F.col("size_b"))
    between = (left["key"] == right["key"]) & (F.col("group_a") < F.col("group_b")) & sizes & near
    return left.join(right, between).select("a", "b", "group_a", "group_b")


def _joined_groups(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """``groups`` (node, component) with the components renamed that ``joined`` (node, component) connects."""
    joined = materialize(joined.select(F.col("node").alias("component"), F.col("component").alias("root")))
    fits = row_count_at_most(joined, BROADCAST_NODES)
    renamed = groups.join(lookup_side(joined, fits), "component", "left")
    return materialize(renamed.select("node", F.coalesce("root", "component").alias("component")))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_hash, n_shingles, ``component`` and ``component_id`` of every document row.

    Documents are linked when their sets of ``words``-grams (A-Z in lower case)
    have a Jaccard similarity of at least ``percent``; a component is all that
    links connect. ``component`` is its key; ``component_id``, its smallest doc_id,
    only names it, as ids may be null or repeat. A text with fewer words is one
    shingle. Texts without words, and null ones, are linked with nothing and have
    no key.
    """
    hashed = materialize(_hashed(documents, words, percent))
    keyed = _shared_keys(hashed)
    grouped = materialize(_deciding_keys(keyed, keyed.select("node", F.col("node").alias("component")).distinct()))
    groups = materialize(grouped.select("node", "component").distinct())
    owners = hashed.join(groups, "node", "left_semi").groupBy("node")
    owners = owners.agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    sets = materialize(_sets(documents, owners, words, percent))
    sketches = materialize(sets.select("node", "n", "sketch", "long_sketch").dropDuplicates(["node"]))

    pair = F.struct("a", "b", "n_a", "n_b", "group_a", "group_b")
    for turn in range(HUB_TURNS + 1):
        if turn:
            grouped = materialize(_deciding_keys(keyed, groups))
        if turn == HUB_TURNS:
            # Finer parts tell which nodes may still have a partner elsewhere; pairs share fewer of the coarser ones.
            # Nodes without one leave more keys to one group only, so the rest is looked at again.
            finer = _shared_keys(_finer_keys(sets, grouped.select("node").distinct(), percent))
            for keys in (finer, finer, keyed):
                grouped = materialize(_deciding_keys(keys, grouped.select("node", "component").distinct()))
        if turn < HUB_TURNS:
            near = _sketch_tested(_hub_pairs(grouped, turn), sketches, percent)
            near = near.groupBy("b").agg(F.min_by(pair, F.struct("apart", "a")).alias("pair")).select("pair.*")
        else:
            near = _sketch_tested(_pairs_between_groups(grouped, sketches, percent), sketches, percent)
        near = materialize(near.select(pair.alias("pair")).distinct().select("pair.*"))
        near = materialize(_long_sketch_tested(near, sketches, percent))
        groups = _joined_groups(groups, connected_components(_similar(near, sets, percent)))

    named = hashed.drop("keys", "spares").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component", "left")
    return named.select("doc_id", "text_hash", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id stays.

    Documents without words all stay. Of a group's rows that share the smallest
    doc_id, one text stays (exact repeats of that row included).
    """
    groups = near_duplicate_groups(documents, words, percent)
    first = groups.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    # Far fewer rows go than stay: as long as their keys can be broadcast, no text is shuffled.
    rows = groups.where("n_shingles > 0").select(F.struct("doc_id", "text_hash").alias("row")).distinct()
    dropped = materialize(rows.join(first, "row", "left_anti"))
    key = free_name(documents, "row_key")
    side = lookup_side(dropped.select(F.col("row").alias(key)), row_count_at_most(dropped, BROADCAST_NODES))
    return documents.withColumn(key, row_key()).join(side, key, "left_anti").select(documents.columns)
