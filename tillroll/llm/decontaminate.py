"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so that a question with
other values still has the same template. Windows of template words are joined
by hash with those of the benchmark. Where a match has placeholders, its slots
must be filled consistently: one value of the item always stands for one value
of the document. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import by_id, read_table, small_side, written

WINDOW = 5
LEAST_PLAIN = 3
"""Plain words of a window that is sought; those of placeholders alone would match anything."""
LEAST_WINDOWS = 8
LEAST_SHARE = 0.8
LEAST_CONSISTENT = 0.75
BAND = 16
"""Matches whose shifts differ by up to half of this many words can belong to one copy of an item."""

NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"

# Units that are replaced after a number.
UNITS = ("%", "kg", "g", "mg", "lb", "lbs", "oz", "km", "m", "cm", "mm", "mi", "ft", "in", "l", "ml", "h", "min", "s",
         "kilograms", "grams", "pounds", "ounces", "kilometers", "meters", "centimeters", "miles", "feet", "inches",
         "liters", "hours", "minutes", "seconds", "days", "weeks", "months", "years", "dollars", "euros", "cents")


SPACE = r"\x20\x09-\x0D"


# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, which are written without spaces between words.
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"


def _spaced(text: Column) -> Column:
    """The text, in which each character of a script without spaces is a word."""
    apart = F.regexp_replace(text, f"[{UNSPACED}](?=[^{SPACE}])|[^{SPACE}](?=[{UNSPACED}])", "$0 ")
    return F.coalesce(F.when(text.rlike(f"[{UNSPACED}]"), apart).otherwise(text), F.lit(""))


def raw_words(text: Column) -> Column:
    return F.split(_spaced(text), f"[{SPACE}]+", -1)


def template_words(text: Column) -> Column:
    """The words of a text's template, one for each of ``raw_words``.

    A name is a capitalised word within a sentence; a number goes from a
    word's first digit to its end; a unit follows a number. Other words lose
    their punctuation and capitals. Each pattern takes linear time.
    """
    names = F.regexp_replace(_spaced(text), rf"\p{{Lu}}(?<=[\p{{L}}\p{{N}},;)'][{SPACE}].)[^{SPACE}]*+", NAME)
    numbers = F.regexp_replace(names, rf"\p{{N}}[^{SPACE}]*+", NUMBER)
    units = F.regexp_replace(numbers, f"(?<={NUMBER}[{SPACE}])(?i:{'|'.join(UNITS)})(?=[{SPACE}.,;:?!]|$)", UNIT)
    other = rf"[^\p{{L}}\p{{M}}{NAME}-{UNIT}{SPACE}]"
    # Of a word of signs alone the first one stays, so that the places are those of the raw words.
    bare = F.regexp_replace(units, rf"{other}++(?=[^{SPACE}])|{other}(?<=[^{SPACE}].){other}*+", "")
    return F.split(F.lower(bare), f"[{SPACE}]+", -1)


def _windows(rows: DataFrame, key: str) -> DataFrame:
    """``key``, the position and the hash of each window of WINDOW template words."""
    # The condition stands within the generator: as a filter it would build every template twice.
    return (rows.select(key, template_words(F.col("text")).alias("_words"))
            .select(key, F.posexplode(F.when(F.size("_words") >= WINDOW, _hashes(F.size("_words") - WINDOW))).alias("_at", "_window")))


def _hashes(last: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))


def _is_plain(word: Column) -> Column:
    return word.rlike(r"[\p{L}\p{M}]") & ~word.rlike(f"[{NAME}-{UNIT}]")


def _items(benchmark: DataFrame) -> DataFrame:
    """The items with their windows that are sought, and how many of these must stand together in a document."""
    text = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    items = benchmark.where("text is not null").select("item_id", text.alias("text")).where("text != ''")
    # The word before an item decides whether its first word reads as a name or a unit.
    after = [F.slice(template_words(F.concat(F.lit(before), "text")), F.lit(2), F.size(raw_words(F.col("text")))) for before in ("a ", "1 ")]
    items = items.select("item_id", raw_words(F.col("text")).alias("_raw"), F.array(template_words(F.col("text")), *after).alias("_templates"))
    words = F.get("_templates", F.lit(0))
    last = F.size(words) - WINDOW
    sought = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                      lambda i: (i <= last) & (F.size(F.filter(F.slice(words, i + 1, WINDOW), _is_plain)) >= LEAST_PLAIN))
    least = F.least(F.lit(LEAST_WINDOWS), F.ceil((last + 1) * F.lit(LEAST_SHARE))).cast("int")
    items = items.withColumn("_sought", sought).withColumn("_least", least)
    return items.withColumn("_whole", (last < 0) | (F.size("_sought") < F.col("_least")))


def _sought_windows(items: DataFrame) -> DataFrame:
    each = (items.where("not _whole").select("item_id", "_sought", F.explode("_templates").alias("_words"))
            .select("item_id", "_sought", F.posexplode(_hashes(F.size("_words") - WINDOW)).alias("_item_at", "_window")))
    return each.where(F.array_contains("_sought", F.col("_item_at"))).select("item_id", "_item_at", "_window").distinct()


def _whole_matches(documents: DataFrame, items: DataFrame, key: str) -> DataFrame | None:
    """Where documents have the whole template of an item that has too few windows to be sought by them."""
    whole = written(items.where("_whole").select("item_id", F.explode("_templates").alias("_words"))
                    .select("item_id", F.size("_words").alias("_length"), F.xxhash64("_words").alias("_window")).distinct(),
                    "decontaminate-whole")
    lengths = [r["_length"] for r in whole.select("_length").distinct().collect()]
    if not lengths:
        return None

    def places(n: int) -> Column:
        every = F.transform(F.sequence(F.lit(0), F.size("_words") - n), lambda i: F.struct(
            i.alias("_shift"), F.lit(n).alias("_length"), F.xxhash64(F.slice("_words", i + 1, n)).alias("_window")))
        return F.when(F.size("_words") >= n, every).otherwise(F.array().cast("array<struct<_shift:int,_length:int,_window:bigint>>"))

    return (documents.select(key, template_words(F.col("text")).alias("_words"))
            .select(key, F.explode(F.concat(*[places(n) for n in sorted(lengths)])).alias("w")).select(key, "w.*")
            .join(small_side(whole), ["_length", "_window"])
            # Each place is a copy of its own.
            .select(key, "item_id", F.lit(0).alias("_item_at"), F.col("_shift").alias("_band"), "_shift", "_length").distinct())


def leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item that it contains.

    ``windows`` of the item's template windows stand in one place of the
    document, in the item's order and with small gaps at most, which is
    ``share`` of them; at least LEAST_WINDOWS, or LEAST_SHARE of a short item,
    make a leak. An item that has too few windows with plain words is sought
    as a whole, and counts as one window; if it is shorter than a window or
    has less than two plain words, its values must be the same.
    ``slots`` counts the item's values between the matches, ``consistent``
    those that always stand for one value; LEAST_CONSISTENT of them must.
    Rows without key or text match nothing.
    """
    documents = documents.select(key, "text").where(F.col(key).isNotNull())
    items = written(_items(benchmark.select("item_id", "text").where("item_id is not null").dropDuplicates(["item_id"])),
                    "decontaminate-benchmark")
    sought = written(_sought_windows(items), "decontaminate-windows")
    shift = F.col("_at") - F.col("_item_at")
    # Bands overlap by half, so that near shifts always share one.
    bands = F.array(2 * F.floor(shift / BAND), 2 * F.floor((shift + BAND // 2) / BAND) + 1)
    found = (_windows(documents, key).join(small_side(sought), "_window")
             .select(key, "item_id", "_item_at", shift.alias("_shift"), F.explode(bands).alias("_band"))
             .groupBy(key, "item_id", "_item_at", "_band").agg(F.min("_shift").alias("_shift"))
             .select(key, "item_id", "_item_at", "_band", "_shift", F.lit(WINDOW).alias("_length")))
    whole = _whole_matches(documents, items, key)
    found = written(found if whole is None else found.union(whole), "decontaminate-found")
    copy = [key, "item_id", "_band"]
    totals = items.select("item_id", F.when(F.col("_whole"), 1).otherwise(F.size("_sought")).alias("_total"),
                          F.when(F.col("_whole"), 1).otherwise(F.col("_least")).alias("_least"))
    hits = written(found.groupBy(*copy).agg(F.count("*").alias("windows")).join(totals, "item_id").where("windows >= _least"),
                   "decontaminate-hits")
    filled = _slots(documents, items, found.join(hits, copy, "left_semi"), key)
    hits = (hits.join(filled, copy, "left").fillna(0, ["slots", "consistent", "_wrong"])
            .withColumn("windows", F.col("windows") - F.col("_wrong"))
            .where((F.col("windows") >= F.col("_least")) & (F.col("consistent") >= F.col("slots") * LEAST_CONSISTENT)))
    best = F.max(F.struct("windows", (F.col("windows") / F.col("_total")).alias("share"), "slots", "consistent"))
    return hits.groupBy(key, "item_id").agg(best.alias("_best")).select(key, "item_id", "_best.*")


def _bare(word: Column) -> Column:
    """A word without the punctuation around it; a sign alone stays."""
    bare = F.regexp_replace(word, r"^[^\p{L}\p{N}-]++|(?<=[\p{L}\p{M}\p{N}])[^\p{L}\p{M}\p{N}]++$", "")
    return F.when(bare == "", word).otherwise(bare)


def _slots(documents: DataFrame, items: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """How many values of an item a copy replaces, how many of them always by the same value, and how many words are wrong.

    Templates hide whether an item's first word is the same, and the values of
    an item that is sought as a whole; these are compared here.
    """
    words = F.get("_templates", F.lit(0))
    free = ~F.col("_whole") | ((F.size(words) >= WINDOW) & (F.size(F.filter(words, _is_plain)) >= 2))
    value = F.col("w._words").rlike(f"[{NAME}-{UNIT}]")
    fixed = F.when(value, ~F.col("_free")).otherwise(F.col("_place") == 0)
    values = (items.select("item_id", "_whole", free.alias("_free"), F.posexplode(F.arrays_zip("_raw", words.alias("_words"))).alias("_place", "w"))
              .where(value | fixed).select("item_id", "_place", fixed.alias("_fixed"), _bare(F.col("w._raw")).alias("_value")))
    copy = [key, "item_id", "_band"]
    slots = (found.select(*copy, "_shift", F.explode(F.sequence("_item_at", F.col("_item_at") + F.col("_length") - 1)).alias("_place"))
             .groupBy(*copy, "_place").agg(F.min("_shift").alias("_shift")).join(values, ["item_id", "_place"]))
    slots = written(slots, "decontaminate-slots")
    ids = written(slots.select(F.col(key).alias("_need")).distinct(), "decontaminate-ids")
    texts = (documents.join(small_side(ids), F.col(key) == F.col("_need"), "left_semi")
             .select(key, raw_words(F.col("text")).alias("_raw")))
    stands = _bare(F.get("_raw", F.col("_place") + F.col("_shift")))
    wrong = F.count_if(F.col("_fixed") & (F.lower("_stands") != F.lower("_value")))
    return (slots.join(texts, key).select(*copy, "_fixed", "_value", stands.alias("_stands"))
            .groupBy(*copy, "_fixed", "_value").agg((F.min("_stands") == F.max("_stands")).alias("_one"), wrong.alias("_wrong"))
            .groupBy(*copy).agg(F.count_if(~F.col("_fixed")).alias("slots"), F.count_if(~F.col("_fixed") & F.col("_one")).alias("consistent"),
                                F.sum("_wrong").alias("_wrong")))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    return by_id(documents, written(leaks(documents, benchmark).select("doc_id").distinct(), "decontaminate-gone"), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents of the corpus contain."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
