"""Benchmark passages in texts, also with other names, numbers and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obitus.llm.expressions import let
from obitus.llm.stages import stored

#: Words of a template window, and the share of an item's windows that a text
#: must hold.
WINDOW_WORDS = 5
MIN_COVERAGE = 0.8
#: Placeholders (private-use characters) and the sign that joins the parts of a number.
NUMBER, NAME, UNIT, POINT, LEADING = "", "", "", "", ""
#: Characters of words: ASCII letters and digits, and all others but punctuation.
WORD = r"A-Za-z0-9\u00C0-\u1FFF\u2070-\u2FFF\u3040-\uFFFF"
#: A capitalised word after a word or a comma, with a few signs between them at most.
NAME_PATTERN = (
    r"[A-Z\u00C0-\u00DE](?<=[a-z0-9\u00DF-\u1FFF,;:][#$%&*|_]{0,4}\s.)(?![A-Z\u00C0-\u00DE])[a-z\u00DF-\u1FFF]*+"
)
#: Any other capitalised word, such as the first of a sentence.
LEADING_PATTERN = rf"[A-Z\u00C0-\u00DE](?<![{WORD}].)(?![A-Z\u00C0-\u00DE])"
#: Words read as a unit after a number.
UNITS = (
    "mm|cm|m|km|g|kg|mg|t|l|ml|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inch(?:es)?"
    "|pounds?|dollars?|euros?|cents?|percent|metres?|meters?|litres?|liters?|grams?|degrees?"
)
#: Most item windows that are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000


def template_words(text: Column, keep_values: bool = False) -> Column:
    """Words of a text in lower case, without punctuation, with numbers, names
    and units replaced by placeholders.

    A name is a capitalised word that follows a word or a comma, or the same
    word at another place, such as the start of a sentence.  A unit is a word of
    ``UNITS`` after a number.  With ``keep_values`` each placeholder is followed
    by what it stands for, so that both forms have the same words at the same
    places, and names at other places begin with ``LEADING``.
    """
    valued = text
    for pattern, replacement in [
        (NAME_PATTERN, f"{NAME}$0"),
        (LEADING_PATTERN, f"{LEADING}$0"),
        (r"[.,](?<=[0-9].)(?=[0-9])", POINT),
        (rf"[0-9](?<![{WORD}].)[0-9{POINT}]*+(?![{WORD}])", f"{NUMBER}$0"),
        (rf"({NUMBER}[0-9{POINT}]*+)\s?({UNITS})(?![{WORD}])", f"$1 {UNIT}$2"),
    ]:
        valued = F.regexp_replace(valued, F.lit(pattern), F.lit(replacement))
    # single words are mostly ASCII, for which lower() is much faster than for whole texts
    words = F.transform(F.regexp_extract_all(valued, F.lit(f"[{WORD}]++"), F.lit(0)), F.lower)
    words = let(words, _with_leading_names)
    return words if keep_values else _bare(words)


def _rest(word: Column) -> Column:
    return F.substring(word, 2, 1 << 30)


def _with_leading_names(words: Column) -> Column:
    """Keep the mark ``LEADING`` only on words that are names elsewhere in the text."""
    marked = lambda sign: F.transform(F.filter(words, lambda w: w.startswith(sign)), _rest)
    return let(F.array_intersect(marked(LEADING), marked(NAME)), lambda names: F.transform(
        words, lambda w: F.when(w.startswith(LEADING) & ~F.array_contains(names, _rest(w)), _rest(w)).otherwise(w)
    ))


def _bare(words: Column, leading: bool = True) -> Column:
    """Template words without the values of their placeholders.  Unless
    ``leading``, names at the start of a sentence are read as plain words."""
    return F.transform(words, lambda w: (
        F.when(w.startswith(LEADING), F.lit(NAME) if leading else _rest(w))
        .when((w >= NUMBER) & (w < LEADING), F.left(w, F.lit(1))).otherwise(w)
    ))


def _has_leading(words: Column) -> Column:
    return F.exists(words, lambda w: w.startswith(LEADING))


def _windows(words: Column) -> Column:
    """Hash of each run of ``WINDOW_WORDS`` words; none for shorter texts."""

    def hashes(single: Column) -> Column:
        first = F.slice(single, F.lit(1), F.greatest(F.size(single) - WINDOW_WORDS + 1, F.lit(0)))
        return F.transform(first, lambda _, k: F.xxhash64(*(F.get(single, k + i) for i in range(WINDOW_WORDS))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), hashes)


def _all_windows(words: Column) -> Column:
    """Hashes of the windows in both readings of names at the start of a
    sentence.  A copy may have such a word elsewhere, or in lower case."""
    return let(words, lambda w: F.when(
        _has_leading(w), F.array_union(_windows(_bare(w, False)), _windows(_bare(w)))
    ).otherwise(_windows(_bare(w))))


def _valued_windows(words: Column) -> Column:
    """The windows of ``_all_windows`` with their places and their words, values
    included.  Windows are compared by ``key``: without a real word, such as in a
    list of numbers, a window stands for its values, otherwise for its form."""

    def read(w: Column, leading: bool) -> Column:
        found = F.transform(_windows(_bare(w, leading)), lambda h, k: F.struct(
            h.alias("window"), k.alias("place"), F.slice(w, k + 1, F.lit(WINDOW_WORDS)).alias("words")
        ))
        return F.transform(found, lambda x: x.withField("key", F.when(
            F.exists(x["words"], lambda one: (one < NUMBER) | (F.left(one, F.lit(1)) > LEADING)), x["window"]
        ).otherwise(F.xxhash64(F.transform(x["words"], _rest)))))

    return let(words, lambda w: F.when(
        _has_leading(w), F.concat(read(w, False), F.filter(read(w, True), lambda x: _has_leading(x["words"])))
    ).otherwise(read(w, True)))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find the texts that hold an item of a benchmark.

    Returns ``text_key`` (MD5 of the text), ``item`` and ``coverage`` (share of
    the item's windows found) for each distinct text and item with a coverage of
    at least ``min_coverage``.

    Windows of template words are looked up by a hash join.  Where they match,
    the values of names and units are compared: in a run of windows each value
    of the item stands for the text's most frequent value at its places, and
    windows with another one don't count.  Each number may change by itself.
    So a question with other numbers or names is found, but not a text that
    merely has the same form.  Windows of nothing but numbers, names and units
    must have the same values.

    Null and short texts match nothing.  Items with a null id or fewer than
    ``WINDOW_WORDS`` words are too short to be recognised and are left out.
    """
    listed = items.select(F.col(item_id).alias("item"), F.col(item_text).cast("string").alias("text"))
    windows = F.explode_outer(_valued_windows(template_words(F.col("text"), keep_values=True))).alias("at")
    asked = stored(
        listed.filter(F.col("item").isNotNull()).distinct().select("item", windows)
        .select("item", F.col("at.place").alias("item_at"), "at.window", "at.key", F.col("at.words").alias("asked")), "items",
    )
    windows = asked.select("window").distinct()
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    text = F.col(text_col).cast("string")
    # two steps, so that the text is hashed once and not for each window
    hashes = docs.select(F.xxhash64(text).alias("text_hash"), _all_windows(template_words(text, keep_values=True)).alias("windows"))
    hashes = hashes.select("text_hash", F.explode_outer("windows").alias("window"))
    likely = stored(hashes.join(windows, "window").select("text_hash").distinct(), "likely")
    texts = docs.select(text.alias("text")).withColumn("text_hash", F.xxhash64("text")).join(likely, "text_hash")
    valued = _valued_windows(template_words(F.col("text"), keep_values=True))
    met = (
        texts.select("text").distinct().select(F.md5("text").alias("text_key"), valued.alias("windows"))
        .select("text_key", F.explode_outer("windows").alias("at"))
        .select("text_key", F.col("at.place").alias("text_at"), "at.key", F.col("at.words").alias("told")).join(asked, "key")
    )
    return _consistent(met, asked, min_coverage)


def _consistent(met: DataFrame, asked: DataFrame, min_coverage: float) -> DataFrame:
    slots = F.filter(
        F.transform(F.arrays_zip("asked", "told"), lambda pair, k: F.struct(
            (F.col("item_at") + k).alias("at"), F.translate(pair["asked"], LEADING, NAME).alias("asked"),
            F.translate(pair["told"], LEADING + NAME, "").alias("told"),
        )),
        lambda slot: slot["asked"].rlike(f"^[{NAME}{UNIT}]"),
    )
    runs = (
        met.select("text_key", "item", "item_at", (F.col("text_at") - F.col("item_at")).alias("offset"), slots.alias("slots"))
        .groupBy("text_key", "item", "offset")
        .agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    )
    sizes = asked.groupBy("item").agg(F.count_distinct("item_at").alias("windows"))
    found = runs.select("text_key", "item", F.explode(_agreeing(F.col("places"), F.col("slots"))).alias("place")).distinct()
    return (
        found.groupBy("text_key", "item").agg(F.count("*").alias("found")).join(sizes, "item")
        .select("text_key", "item", (F.col("found") / F.col("windows")).alias("coverage"))
        .filter(F.col("coverage") >= min_coverage)
    )


def _agreeing(places: Column, slots: Column) -> Column:
    """The places of a run's windows, without those that hold a slot whose value
    is not the most frequent one (of equally frequent ones, the first) for what
    the item has there."""
    values = F.array_distinct(F.transform(slots, lambda s: s["asked"]))
    pairs = F.array_distinct(F.transform(slots, lambda s: F.struct(s["asked"], s["told"])))

    def odd(own: Column) -> Column:
        votes = F.transform(own, lambda s: F.struct(
            F.size(F.filter(own, lambda o: o["told"] == s["told"])).alias("n"), (-s["at"]).alias("first"), s["told"].alias("told")
        ))
        return let(F.array_max(votes)["told"], lambda usual: F.filter(own, lambda s: s["told"] != usual))

    strays = F.flatten(F.transform(values, lambda v: let(F.filter(slots, lambda s: s["asked"] == v), odd)))
    spoilt = F.flatten(F.transform(strays, lambda s: F.sequence(s["at"] - WINDOW_WORDS + 1, s["at"])))
    return F.when(F.size(pairs) == F.size(values), places).otherwise(F.array_except(places, spoilt))


def contaminated_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """One row per text that holds a benchmark item: ``id_col``, ``items`` (the
    sorted ids) and ``coverage`` (the best).  Clean texts give no row, repeated
    rows one each.  See ``benchmark_matches``."""
    matches = benchmark_matches(docs, items, text_col, **options)
    found = matches.groupBy("text_key").agg(
        F.sort_array(F.collect_set("item")).alias("items"), F.max("coverage").alias("coverage")
    )
    keyed = docs.select(F.col(id_col), F.md5(F.col(text_col).cast("string")).alias("text_key"))
    return keyed.join(found, "text_key").select(id_col, "items", "coverage")


def without_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, null texts
    included, with all their columns."""
    found = benchmark_matches(docs, items, text_col, **options).select("text_key").distinct()
    return docs.join(found, F.md5(F.col(text_col).cast("string")) == found["text_key"], "left_anti")
