"""Secret scan with a random forest that removes false positives.

Every long run of key characters in a text is a candidate, and so is a shorter
value that is assigned to a name like ``password``. A forest judges it by its
length, the transitions between its kinds of characters, how much of it
dictionary words cover, its path, and the words around it. The forest is
trained from labelled findings. Everything runs as DataFrame functions and
Spark's own learning library.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import hash_bound, small_side, written

KEY = "A-Za-z0-9_+/~.-"
ASSIGNED = r"(?i:token|secret|passwd|password|pwd|api.?key|access.?key|private.?key|credential)[\w.-]{0,12}[\"']?\s{0,2}[:=]\s{0,2}[\"']?"
# Matches begin where a run of key characters does, so that long runs take linear time.
# A run before an assigned value is the value's name, not a candidate with padding.
CANDIDATE = (rf"(?<![{KEY}])(?:(?<=[:=][\"'\s]{{0,3}})(?<={ASSIGNED})[^\s\"'<>&,;]{{8,}}+"
             rf"|[{KEY}]{{16,}}+(?!=+[\"']?[{KEY}])={{0,2}}+)")
AROUND = 40
"""Characters before and after a candidate that are looked at."""
DICTIONARY_SHARE = 10_000
"""A dictionary word stands in at least one of so many documents, and in two."""
FIT_FINDINGS = 20_000
"""Labelled findings that a forest is trained on, at most."""
SECRET = 0.5

# Words that stand before credentials, and words before other long values.
KEY_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer"
OTHER_WORDS = "sha|md5|digest|checksum|commit|hash|uuid|revision|etag|integrity"

FEATURES = ("length", "letters", "upper", "digits", "hex_only", "letter_digit", "case_changes", "vowel_runs", "covered",
            "slashes", "dots", "test_path", "key_word", "other_word", "assigned", "quoted")


def candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id``, ``nth`` place in the text, ``candidate``, ``before``, ``after`` and ``path`` of each candidate.

    Whole texts are split at the candidates, so that the pieces between are
    the words around them; a candidate just before belongs to them, as it may
    be the name of a value. A null text has none.
    """
    text = F.col("text")
    pieces = documents.select("doc_id", F.col(path).cast("string").alias("path"), F.split(text, CANDIDATE, -1).alias("_between"),
                              F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("_found"))
    # A text that begins with a candidate has an empty piece before it.
    each = F.transform("_found", lambda c, i: F.struct(
        (i + 1).alias("nth"), c.alias("candidate"),
        F.right(F.concat(F.coalesce(F.right(F.get("_found", i - 1), F.lit(AROUND)), F.lit("")), F.get("_between", i)), F.lit(AROUND)).alias("before"),
        F.left(F.get("_between", i + 1), F.lit(AROUND)).alias("after")))
    return pieces.select("doc_id", "path", F.explode(each).alias("c")).select("doc_id", "path", "c.*")


def dictionary(documents: DataFrame) -> DataFrame:
    """Hashes (``word``) of the words that stand alone, not within keys, in enough documents; their number is bounded by that share."""
    least = F.lit(max(2, documents.count() // DICTIONARY_SHARE))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\p{L}0-9_])\p{L}{3,}+(?![0-9_])"), F.lit(0)))
    counts = documents.select(F.explode(words).alias("word")).groupBy(F.xxhash64("word").alias("word")).count()
    return written(counts.where(F.col("count") >= least).select("word"), "secrets-dictionary")


def covered(found: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with ``_covered``, the share of their characters in dictionary words, which may be joined as in ``dbUserName`` or ``db_user``."""
    parts = (found.select("candidate").distinct()
             .select(F.xxhash64("candidate").alias("_value"), F.explode(F.regexp_extract_all("candidate", F.lit("[A-Z]?[a-z]{2,}+|[A-Z]{3,}+"), F.lit(0))).alias("part"))
             .select("_value", F.xxhash64(F.lower("part")).alias("word"), F.length("part").alias("n")))
    known = written(parts.join(small_side(words), "word").groupBy("_value").agg(F.sum("n").alias("_n")), "secrets-covered")
    return (found.withColumn("_value", F.xxhash64("candidate")).join(small_side(known), "_value", "left")
            .withColumn("_covered", F.coalesce("_n", F.lit(0)) / F.length("candidate")).drop("_value", "_n"))


def _share(pattern: str, of: Column) -> Column:
    return F.regexp_count(of, F.lit(pattern)) / F.length(of)


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    c, before = F.col("candidate"), F.lower(F.coalesce("before", F.lit("")))
    values = {
        "length": F.length(c), "letters": _share("[A-Za-z]", c), "upper": _share("[A-Z]", c), "digits": _share("[0-9]", c),
        "hex_only": c.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), "letter_digit": _share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", c),
        "case_changes": _share("[a-z](?=[A-Z])|[A-Z](?=[a-z])", c), "vowel_runs": _share("[aeiouAEIOU]+", c),
        "covered": F.col("_covered"),
        "slashes": F.regexp_count(c, F.lit("/")), "dots": F.regexp_count(c, F.lit("[.]")),
        "test_path": F.lower(F.coalesce("path", F.lit(""))).rlike("test|example|sample|fixture|mock|doc"),
        "key_word": before.rlike(KEY_WORDS), "other_word": before.rlike(OTHER_WORDS), "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike("[\"']$") & F.coalesce("after", F.lit("")).rlike("^[\"']"),
    }
    return covered(found, words).withColumns({f"_{name}": values[name].cast("double") for name in FEATURES})


def _vectors(found: DataFrame, words: DataFrame) -> DataFrame:
    columns = [f"_{name}" for name in FEATURES]
    return VectorAssembler(inputCols=columns, outputCol="_features").transform(with_features(found, words)).drop(*columns)


def train(findings: DataFrame, words: DataFrame) -> RandomForestClassificationModel | None:
    """A forest from findings (columns of ``candidates`` and ``is_secret`` 0 or 1); none if a label is missing altogether."""
    good = findings.where(F.col("is_secret").isin(0, 1) & (F.length("candidate") > 0)).select("candidate", "before", "after", "path", "is_secret")
    draw = F.xxhash64("candidate", "before", "after", "path")
    chosen = written(good.where(draw <= F.lit(hash_bound(good.count(), FIT_FINDINGS))).orderBy(draw, "candidate", "before").limit(FIT_FINDINGS), "secrets-chosen")
    rows = written(_vectors(chosen, words).select("_features", F.col("is_secret").cast("double").alias("label")), "secrets-findings")
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(featuresCol="_features", numTrees=30, maxDepth=7, seed=11).fit(rows)


def scan(documents: DataFrame, findings: DataFrame, path: str = "source") -> DataFrame:
    """Each candidate of the documents with its ``score`` from 0 to 1 and whether it ``is_secret``.

    The value itself isn't repeated: ``shown`` has the first eighth of its
    characters, four at most, and ``digest`` tells equal values. Without labels of both kinds every
    candidate scores 1, so that nothing is removed. Repeated rows repeat their
    candidates.
    """
    words = dictionary(documents)
    model = train(findings, words)
    found = _vectors(written(candidates(documents, path), "secrets-candidates"), words)
    if model is None:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        scored = model.transform(found).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("doc_id", "nth", F.length("candidate").alias("length"), F.left("candidate", F.least(F.lit(4), F.floor(F.length("candidate") / 8).cast("int"))).alias("shown"),
                         F.sha2(F.col("candidate"), 256).alias("digest"), "score", (F.col("score") >= SECRET).alias("is_secret"))
