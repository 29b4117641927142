"""Find benchmark items inside documents, also with changed numbers, names or units.

Texts become templates: numbers, the units after them and capitalised names
turn into typed placeholders. A capital that opens a sentence may belong to a
name or not, so every text is read both ways. Windows of template words are
hash-joined with those of the benchmark. What stood at the placeholders must
then be consistent: one value of the item always becomes the same value in the
document, as in a question asked again with other parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.llm.rows import split_rows
from tripgraph.session import cut_lineage

NUMBER, UNIT, NAME = "0num", "0unit", "0name"
UNITS = "km|cm|mm|kg|mg|ml|miles?|metres?|meters?|feet|inch(?:es)?|grams?|litres?|liters?|hours?|minutes?|seconds?|days?|weeks?|years?|dollars?|euros?|cents?|percent|%|°C|°F"
# Possessive repeats: Java matches others of a group by recursion, and a long list would overflow the stack.
_CAPITALS = r"\p{Lu}[\p{L}'-]*+(?: \p{Lu}[\p{L}'-]*+)*+"
READINGS = (rf"(?<=[\p{{Ll}},;] ){_CAPITALS}", rf"(?<!\p{{L}}){_CAPITALS}")  # names inside sentences only, and anywhere
_NUMBERS = r"[0-9]++(?:[.,:/][0-9]++)*+"
_MEASURES = rf"{NUMBER} +({UNITS})(?![\p{{L}}\p{{N}}])"
_BETWEEN = r"[^\p{L}\p{N}]+"

BROADCAST_ROWS = 1_000_000  # benchmark windows up to this many are sent to every task


def _numbered(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _NUMBERS, f" {NUMBER} ")


def _measured(text: Column) -> Column:
    return F.regexp_replace(_numbered(text), _MEASURES, f"{NUMBER} {UNIT}")


def template_words(measured: Column, names: str) -> Column:
    """The lower-case words of a text whose numbers and units are placeholders, with placeholders for ``names``."""
    named = F.regexp_replace(measured, names, f" {NAME} ")
    return F.filter(F.split(F.lower(named), _BETWEEN), lambda word: word != "")


def slot_values(text: Column, words: Column, names: str) -> Column:
    """``(place, value)`` of every placeholder in ``words``, the template of ``text``."""
    kinds = [
        (NUMBER, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_NUMBERS), F.lit(0))),
        (UNIT, F.regexp_extract_all(_numbered(text), F.lit(_MEASURES), F.lit(1))),
        (NAME, F.regexp_extract_all(_measured(text), F.lit(names), F.lit(0))),
    ]
    return F.concat(*(_placed(words, kind, values) for kind, values in kinds))


def _placed(words: Column, kind: str, values: Column) -> Column:
    places = F.filter(F.transform(words, lambda word, at: F.when(word == kind, at)), lambda place: place.isNotNull())
    return F.zip_with(places, values, lambda place, value: F.struct(place.alias("place"), F.lower(value).alias("value")))


def _read(texts: DataFrame, slots: bool = False) -> DataFrame:
    # One row per text and reading, with its template words and, if asked for, what stood at the placeholders.
    both = F.array(*(
        F.struct(F.lit(i).alias("reading"), template_words(F.col("measured"), names).alias("words"))
        for i, names in enumerate(READINGS)
    ))
    kept = [name for name in texts.columns if name != "text" or slots]
    measured = texts.select(*kept, _measured(F.col("text")).alias("measured"))
    read = measured.select(*kept, F.explode(both).alias("read")).select(*kept, "read.*").filter(F.size("words") > 0)
    if not slots:
        return read
    values = [slot_values(F.col("text"), F.col("words"), names) for names in READINGS]
    return read.withColumn("slots", F.when(F.col("reading") == 0, values[0]).otherwise(values[1])).drop("text")


def _window(size: int) -> Column:
    # Hash of the ``size`` words from ``place`` on; NULL where fewer are left.
    words = (F.get("words", F.col("place") + i) for i in range(size))
    return F.when(F.size("words") - F.col("place") >= size, F.xxhash64("reading", *words))


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 8, share: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, matched, windows, changed)`` per benchmark item found in a document.

    ``matched`` of an item's ``windows`` windows of ``size`` template words stand
    in the document; windows of items under twice that length are half the item,
    but those of items up to ``size`` words are the whole item. Words may be added, left out or replaced in between: an item
    counts as found when as many of its words stand there, in or beside a matched
    window, as an unbroken run of ``share`` of its windows has. Its placeholders
    must map consistently; ``changed`` counts placeholder values that differ.
    Items under ``size`` words must stand there whole, and unchanged if most of
    their words are placeholders.
    NULL and empty texts match nothing, repeated rows and ids give one result,
    rows without an id are reported under NULL, and other columns are ignored.
    """
    length = F.size("words")
    own = F.when(length <= size, length).when(length < 2 * size, F.floor(length / 2).cast("int")).otherwise(size)
    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), "text").distinct()
    items = cut_lineage(_read(items, slots=True).withColumn("size", own))
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())
    window = F.coalesce(F.lit(None).cast("long"), *(F.when(F.col("size") == known, _window(known)) for known in sizes))
    asked = (
        items.select("item", "reading", "size", "words", F.posexplode("words").alias("place", "word"))
        .select("item", "reading", F.size("words").alias("length"), F.col("place").alias("item_place"), window.alias("window"))
        .filter("window IS NOT NULL")
    )
    if asked.count() <= BROADCAST_ROWS:
        asked = F.broadcast(asked)
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("copy"), "text")
    runs = (
        _read(texts)
        .select("copy", "reading", "words", F.posexplode("words").alias("place", "word"))
        .select("copy", "place", F.explode(F.array(*map(_window, sizes)).cast("array<long>")).alias("window"))
        .join(asked, "window")
        .groupBy("copy", "item", "reading", "length", (F.col("place") - F.col("item_place")).alias("offset"))
        .agg(F.collect_set("item_place").alias("places"))
    )
    # Runs at offsets less than an item's length apart may be one copy with edits; further ones are other copies.
    # Every offset is also tried alone, and in two overlapping rows of ranges.
    half = F.greatest(F.lit(1), F.floor(F.col("length") / 2))
    ranges = [F.col("offset"), F.floor(F.col("offset") / (2 * half)), F.floor((F.col("offset") + half) / (2 * half))]
    near = F.explode(F.array(*(F.struct(F.lit(i).alias("row"), at.cast("long").alias("at")) for i, at in enumerate(ranges))))
    hits = cut_lineage(
        runs.withColumn("near", near)
        .groupBy("copy", "item", "reading", "near")
        .agg(F.sort_array(F.collect_list(F.struct(F.size("places").alias("count"), "offset", "places")), asc=False).alias("runs"))
    )

    _, suspects = split_rows(texts, hits, ["copy"])
    suspects = _read(suspects.join(hits.select("copy").distinct(), "copy", "left_semi").distinct(), slots=True)
    asked = items.select("item", "item_id", "reading", F.struct("words", "slots", "size", (length - F.col("size") + 1).alias("windows")).alias("asked"))
    compared = hits.join(asked, ["item", "reading"]).join(suspects, ["copy", "reading"])
    compared = cut_lineage(
        compared.select(
            "doc_id", "item_id", F.size("asked.words").alias("length"), "asked.windows", _pairs().alias("pairs"),
            _words_in_line(size).alias("in_line"), F.size(F.array_distinct(F.flatten("runs.places"))).alias("matched"),
        )
    )
    needed = F.greatest(F.lit(1), F.col("length") - size + 1) * share + size - 1
    return (
        compared.filter(F.col("in_line") + F.size("pairs") >= F.least("length", needed))
        .filter(F.size(F.array_distinct("pairs.value")) == F.size(F.array_distinct("pairs")))
        .withColumn("changed", F.size(F.filter("pairs", lambda pair: pair["value"] != pair["new"])))
        .filter((F.col("length") >= size) | (F.size("pairs") * 2 <= F.col("length")) | (F.col("changed") == 0))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("matched", -F.col("changed"), "windows")).alias("best"))
        .select("doc_id", "item_id", "best.matched", "best.windows", (-F.col("best.col2")).alias("changed"))
    )


def _words_in_line(size: int) -> Column:
    # How many of the item's words, without placeholders, the document has in or beside a matched window, at its offset.
    def stands(word: Column, at: Column) -> Column:
        def same(run: Column) -> Column:
            beside = F.exists(run["places"], lambda start: (start - size <= at) & (at < start + F.col("asked.size") + size))
            return (F.get("words", (at + run["offset"]).cast("int")) == word) & beside

        return F.when(~word.isin(NUMBER, UNIT, NAME) & F.exists("runs", same), at)

    return F.size(F.filter(F.transform("asked.words", stands), lambda at: at.isNotNull()))


def _pairs() -> Column:
    # What the item and the document have at the placeholders inside matched windows; the longest run goes first.
    def pair(slot: Column) -> Column:
        def covers(run: Column) -> Column:
            return F.exists(run["places"], lambda at: (at <= slot["place"]) & (slot["place"] < at + F.col("asked.size")))

        place = slot["place"] + F.get(F.filter("runs", covers), F.lit(0))["offset"]
        there = F.filter("slots", lambda own: own["place"] == place)
        return F.struct(slot["value"].alias("value"), F.get(there, F.lit(0))["value"].alias("new"))

    return F.filter(F.transform("asked.slots", pair), lambda found: found["new"].isNotNull())
