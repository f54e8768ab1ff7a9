"""Finding benchmark passages in documents by a prefix-filtered set join.

Benchmark items are cut into windows of consecutive words, and windows into
shingles (short runs of words). One pass over the texts keeps the places of
shingles that the benchmark holds and counts them. A window occurs in a
document only if all of its shingles do, so it is enough to join on one
necessary shingle for each window: the rarest in the corpus. Each match fixes
where the window would have to begin; candidates out of bounds are dropped, and
for the rest every shingle of the window must stand at its own place.

All steps are DataFrame functions. Texts are read once and never shuffled;
positions of words are shuffled only when the benchmark is too large to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.rows import keep_rows, row_key
from shopfloor.runtime import lookup_side, materialize, row_count_at_most

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything of ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A shingle row takes under 200 bytes, so a broadcast stays within 20 MB.
BROADCAST_SHINGLES = 100_000
_HITS = "array<struct<start:int,end:int,items:array<string>>>"


def words(text: Column) -> Column:
    """Words of a text with A-Z (and no other letters) in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def shingles(tokens: str, length: int) -> Column:
    """Hashes of all runs of ``length`` words of an array column, in order."""
    hashed = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - length + 1),
        lambda i: F.xxhash64(*[F.element_at(tokens, (i + j).cast("int")) for j in range(length)]),
    )
    return F.when(F.size(tokens) >= length, hashed)


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows (arrays of words) and the ids of the items that hold them.

    An item shorter than a window is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = F.explode(F.transform(starts, lambda i: F.slice("words", i, size)))
    return items.select("item_id", windows.alias("window")).groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document row: ``row``, ``n_words``, ``hits`` (start, end, items of each window found)."""
    windows = benchmark_windows(benchmark, window_words)
    length = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    run = F.coalesce(*[F.when(length == n, shingles("window", n)) for n in range(1, SHINGLE_WORDS + 1)])
    windows = materialize(windows.select(F.size("window").alias("size"), "items", length.alias("length"), run.alias("run")))
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect()) or [SHINGLE_WORDS]
    tokens = windows.select(F.explode("run").alias("shingle")).distinct()
    fits = row_count_at_most(tokens, BROADCAST_SHINGLES)

    # Every document also yields one mark (at -1), so that none gets lost in the join.
    docs = documents.select(row_key().alias("row"), words(F.col("text")).alias("words"))
    mark, no_shingles = F.array(F.lit(0).cast("long")), F.array().cast("array<bigint>")
    wanted = lookup_side(tokens.union(tokens.sparkSession.range(1)).distinct(), fits)
    found = None
    for n in lengths:
        places = F.concat(mark, F.coalesce(shingles("words", n), no_shingles))
        part = docs.select("row", F.size("words").alias("n_words"), F.posexplode(places).alias("at", "shingle"))
        part = part.join(wanted, "shingle").withColumn("at", F.col("at") - 1)
        found = part if found is None else found.unionByName(part)
    found = materialize(found)

    frequency = found.where("at >= 0").groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct("frequency", "offset"))
    prefixes = (
        windows.select("*", F.posexplode("run").alias("offset", "shingle"))
        .join(frequency, "shingle")
        .groupBy("run", "size", "items")
        .agg(rarest.alias("prefix"))
        .select("prefix.*", "run", "size", "items")
    )
    start = (F.col("at") - F.col("offset")).alias("start")
    in_bounds = (F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n_words"))
    candidates = found.where("at >= 0").join(prefixes, "shingle").select("row", "n_words", start, "size", "run", "items")
    candidates = candidates.where(in_bounds).groupBy("row").agg(F.collect_set(F.struct("start", "size", "run", "items")).alias("candidates"))
    place = F.when(F.col("at") >= 0, F.struct("at", "shingle"))
    rows = found.groupBy("row").agg(F.max("n_words").alias("n_words"), F.collect_set(place).alias("places"))
    verified = F.filter(
        "candidates",
        lambda c: F.size(
            F.array_except(F.transform(c["run"], lambda h, i: F.struct((c["start"] + i).alias("at"), h.alias("shingle"))), F.col("places"))
        )
        == 0,
    )
    spans = F.transform(
        verified, lambda c: F.struct(c["start"].alias("start"), (c["start"] + c["size"]).alias("end"), c["items"].alias("items"))
    )
    hits = F.array_sort(spans)
    return rows.join(candidates, "row", "left").select("row", "n_words", F.coalesce(hits, F.array().cast(_HITS)).alias("hits"))


def covered(hits: str) -> Column:
    """How many positions sorted spans (start, end) cover; overlaps count once."""
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    merged = F.aggregate(
        hits,
        begin,
        lambda a, h: F.struct(
            (a["n"] + F.greatest(h["end"] - F.greatest(a["end"], h["start"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], h["end"]).alias("end"),
        ),
        lambda a: a["n"],
    )
    return merged


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of the benchmark, with their columns unchanged.

    Documents without words, also null texts, stay. An empty benchmark drops
    nothing.
    """
    found = benchmark_hits(documents, benchmark, window_words).where(F.size("hits") > 0)
    return keep_rows(documents, found)
