"""Secret scanning with a random forest that removes false positives.

Long tokens with a digit are candidates, and so is any value that is quoted or
assigned after a word like "password". A forest trained on labelled findings
judges each from its length, its changes between character classes, how much
of it dictionary words cover, the path it was found under and the words next to
it. Everything is DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.runtime import materialize

CANDIDATE = r"[A-Za-z0-9_/+=\-]{16,}"
# A value of 6 characters or more after a word that announces a secret: in double quotes, single quotes, or assigned.
ASSIGNED = (
    r"(?i)(?:pass(?:word|wd|phrase)?|secret|token|api[ _-]?key|credential)[\"']?\s*"
    r"(?:[:=]?\s*(?:\"([^\"\n]{6,})\"|'([^'\n]{6,})')|[:=]\s*([^\s\"'<>,;]{5,}[^\s\"'<>,;.)]))"
)
# Words that mark names and examples rather than random strings.
DICTIONARY = (
    "about access account admin build cache change class client code config content count data date debug default demo "
    "device document dummy error event example file filter first format function group header home image index info input "
    "item label length level line list local message method model module name node number object option order output page "
    "param password path place plan point print project property public query record release report request response result "
    "sample script section secret server service session setting source space start state status string style system table "
    "target test text time title token total type update user value version view window work"
).split()
SECRET_NEIGHBOURS = r"(?i)(pass(word|wd|phrase)?|secret|token|api[ _-]?key|auth|credential|bearer|private)\W*$"
HARMLESS_NEIGHBOURS = r"(?i)(sha\d*|md5|checksum|commit|revision|digest|uuid|build|order|invoice|card)\W*$"
HARMLESS_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/|vendor)"
CONTEXT = 40
FEATURES = [
    "length", "transitions", "digits", "upper", "variety", "coverage", "harmless_path", "secret_word", "harmless_word", "assigned",
]
# The forest is fitted to at most this many findings, the first by a hash.
MAX_FINDINGS = 20_000


def _share(text: Column, pattern: str) -> Column:
    """Share of the characters that the pattern removes."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` (candidate, before, path; nulls count as empty) with the columns of FEATURES."""
    c, before, path = (F.coalesce(F.col(x), F.lit("")) for x in ("candidate", "before", "path"))
    changes = r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]"
    return findings.withColumns(
        {
            "length": F.length(c).cast("double"),
            "transitions": _share(c, changes),
            "digits": _share(c, "[0-9]"),
            "upper": _share(c, "[A-Z]"),
            "variety": F.size(F.array_distinct(F.split(c, ""))) / F.greatest(F.length(c), F.lit(1)),
            "coverage": _share(F.lower(c), "|".join(DICTIONARY)),
            "harmless_path": path.rlike(HARMLESS_PATH).cast("double"),
            "secret_word": before.rlike(SECRET_NEIGHBOURS).cast("double"),
            "harmless_word": before.rlike(HARMLESS_NEIGHBOURS).cast("double"),
            "assigned": before.rlike("[=:]\\s*[\"']?$").cast("double"),
        }
    )


def candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """doc_id, text_hash, candidate, the text before it, path and how often the document has the candidate.

    One row for each candidate of a document and each different text before it.
    """
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(path).cast("string").alias("path"), "text")

    def place(candidate: Column, before: Column) -> Column:
        return F.struct(candidate.alias("candidate"), F.right(before, F.lit(CONTEXT)).alias("before"))

    def token(gap: Column, run: Column) -> Column:
        # "name=value" is one run of characters; the value is the candidate.
        name = F.regexp_extract(run, "^[A-Za-z_-]+=", 0)
        return F.when(run.rlike("[0-9]"), place(F.substring(run, F.length(name) + 1, F.length(run)), F.concat(gap, name)))

    def value(hit: Column) -> Column:
        found = F.concat(*[F.regexp_extract(hit, ASSIGNED, i) for i in (1, 2, 3)])
        quote = F.when(F.regexp_extract(hit, ASSIGNED, 3) == "", 1).otherwise(0)
        return place(found, F.substring(hit, F.lit(1), F.length(hit) - F.length(found) - quote))

    tokens = F.zip_with(F.split("text", CANDIDATE), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), token)
    tokens = F.filter(tokens, lambda p: F.length(p["candidate"]) >= 16)
    values = F.transform(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0)), value)
    # Values with a long token are among the tokens already.
    values = F.filter(values, lambda p: ~F.exists(F.col("tokens"), lambda t: F.contains(p["candidate"], t["candidate"])))
    docs = docs.withColumn("tokens", tokens).withColumn("places", F.concat("tokens", values)).where(F.size("places") > 0)
    found = docs.select("*", F.explode(F.array_distinct("places")).alias("place")).select("*", "place.*")
    times = F.size(F.filter("places", lambda p: p["candidate"] == F.col("candidate")))
    return found.select("doc_id", "text_hash", "candidate", "before", "path", times.alias("times"))


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """A forest fitted to labelled findings: candidate, before, path, is_secret (0 or 1).

    None if they aren't of both kinds, as there is nothing to learn from then.
    """
    known = findings.where("candidate is not null and is_secret is not null")
    # Written once: the forest reads its findings several times.
    known = materialize(known.orderBy(F.xxhash64("candidate", "before", "path")).limit(MAX_FINDINGS))
    if known.select(F.col("is_secret").cast("double")).distinct().count() < 2:
        return None
    rows = with_features(known).withColumn("label", F.col("is_secret").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def judge(model: PipelineModel | None, found: DataFrame) -> DataFrame:
    """``found`` with the forest's ``probability`` that a candidate is a secret; 1 without a forest."""
    if model is None:
        return found.withColumn("probability", F.lit(1.0))
    scored = model.transform(with_features(found))
    return scored.withColumn("probability", vector_to_array("probability")[1]).select(*found.columns, "probability")


def scan_secrets(documents: DataFrame, findings: DataFrame, least: float = 0.5) -> DataFrame:
    """Candidates of all documents with ``probability`` and ``is_secret``.

    A candidate with several places in a document has the highest probability of them, and the text before that place.
    A null text has no candidates; a null path counts as empty. Without findings of
    both kinds no candidate is ruled out. An empty table of documents gives no rows.
    """
    judged = judge(train_forest(findings), candidates(documents))
    best = judged.groupBy("doc_id", "text_hash", "candidate", "path").agg(
        F.max_by("before", "probability").alias("before"), F.first("times").alias("times"), F.max("probability").alias("probability")
    )
    found = best.select("doc_id", "candidate", "before", "path", "times", "probability")
    return found.withColumn("is_secret", F.col("probability") >= least)
