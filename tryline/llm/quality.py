"""Quality rules whose thresholds follow the corpus.

Each document gets a few counts and ratios. Mergeable quantile sketches (KLL)
of the ratios, one for each language and source, say what is usual there; a
document far outside the usual range of its own group is rejected. Everything
is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tryline.llm.spans import unused
from tryline.session import stage

#: Repeated passages are found by windows of this many words.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Ratio: the least distance between a group's upper quartile and its limit,
#: for groups in which the ratio hardly varies: they would else reject harmless
#: documents.
RATIOS = {
    "symbols_per_word": 0.25,
    "marks_per_word": 0.25,
    "capitals_per_letter": 0.04,
    "letters_per_word": 1.0,
    "dup_lines_per_line": 0.5,
    "doubles_per_word": 0.07,
}
#: The limit lies this many quartile distances beyond the upper quartile.
REACH = 10.0
#: Documents that a sketch needs behind it to set a threshold.
MIN_GROUP = 100

#: Character classes.
SYMBOLS = "#*$%&|<>"
MARKS = r"!?#*$%&|<>=+~^_\\{}\[\]@"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once for each row."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, characters: str) -> Column:
    """Characters of ``text`` that match a character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def _window_hashes(words: Column) -> Column:
    """A hash of every window of WINDOW words: pairs, pairs of pairs, and so on."""

    def joined(hashes: Column, step: int) -> Column:
        if step == WINDOW:
            return F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1))
        both = F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        return _let(both, lambda h: joined(h, 2 * step))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: joined(h, 1))


def _covered_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""
    # In the order of their hashes, repeated windows are neighbours.
    ordered = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

    def repeated(order: Column) -> Column:
        same = F.zip_with(order, F.slice(order, 2, F.size(order)), lambda a, b: a["h"] == b["h"])
        flags = F.arrays_zip(order.alias("w"), same.alias("next"), F.concat(F.array(F.lit(False)), same).alias("last"))
        return F.filter(F.transform(flags, lambda z: F.when(z["next"] | z["last"], z["w"]["k"])), lambda k: k.isNotNull())

    return F.aggregate(
        F.array_sort(_let(ordered, repeated)),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, k: F.struct((k + WINDOW).alias("end"), (s["n"] + k + WINDOW - F.greatest(s["end"], k)).alias("n")),
        lambda s: s["n"],
    )


def _repeated_words(words: Column) -> Column:
    found = _let(_window_hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_words(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def _doubles(words: Column) -> Column:
    """Words that equal the one before."""
    return F.size(F.filter(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: a == b), lambda same: same))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use (columns of their names are replaced):
    ``n_words``, ``word_chars``, ``n_repeat_words`` (words in 8-word windows
    found twice or more), ``n_doubles`` (words that equal the one before),
    ``n_lines`` (with a word), ``n_dup_lines`` (those
    that equal an earlier one), ``n_symbols``, ``n_marks`` and ``n_capitals``.
    They are zero for null and empty texts."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    of_words = _let(
        words,
        lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words"), _doubles(w).alias("n_doubles")),
    )
    of_lines = _let(lines, lambda own: F.struct(F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines")))
    characters = F.struct(*(_count(body, c).alias(name) for name, c in (("n_symbols", SYMBOLS), ("n_marks", MARKS), ("n_capitals", r"\p{Lu}"))))
    names = ["n_words", "word_chars", "n_repeat_words", "n_doubles", "n_lines", "n_dup_lines", "n_symbols", "n_marks", "n_capitals"]
    docs = docs.drop(*names)
    w, l, c = unused(docs, "of_words", "of_lines", "of_characters")
    # A generator runs once for each row, however many of its columns are used.
    counts = docs.select("*", F.inline(F.array(F.struct(of_words.alias(w), of_lines.alias(l), characters.alias(c)))))
    return counts.select(*docs.columns, *(F.col(part)[n].cast("long").alias(n) for part, own in ((w, names[:4]), (l, names[4:6]), (c, names[6:])) for n in own))


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add the ratios that the rules judge (see RATIOS) to ``measured`` rows."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counts.withColumns(
        {
            "symbols_per_word": F.col("n_symbols") / words,
            "marks_per_word": F.col("n_marks") / words,
            "capitals_per_letter": F.col("n_capitals") / letters,
            "letters_per_word": F.col("word_chars") / words,
            "dup_lines_per_line": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "doubles_per_word": F.col("n_doubles") / words,
        }
    )


def thresholds(rows: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The highest allowed value of each ratio for each language and source.

    A sketch is built once for each language and source. Where fewer than
    MIN_GROUP documents stand behind it, the merged sketch of the language, or
    of all documents, takes its place. Null languages and sources are groups of
    their own.
    """
    sketches = rows.groupBy(lang, source).agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS))

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias(f"{prefix}n"), *(F.kll_merge_agg_double(r).alias(prefix + r) for r in RATIOS))

    wide = sketches.alias("own").join(merged([lang], "lang_").withColumnRenamed(lang, "lang_key"), F.col(lang).eqNullSafe(F.col("lang_key")))
    wide = wide.join(F.broadcast(merged([], "all_")))  # one row

    def limit(ratio: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(ratio)).when(F.col("lang_n") >= MIN_GROUP, F.col(f"lang_{ratio}")).otherwise(F.col(f"all_{ratio}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(REACH * (high - low), F.lit(least))

    return wide.select(lang, source, *(limit(r, least).alias(f"max_{r}") for r, least in RATIOS.items()))


def judged(counts: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` (under MIN_WORDS words, or over MAX_REPEATED_PERCENT
    of the words repeated) and ``kept`` (neither that nor above a threshold).

    ``counts`` comes from ``measured`` and should be a stored table, as it is
    read twice. Only documents that pass the base rules shape the thresholds.
    """
    counts = counts.drop("base_failed", "kept")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = with_ratios(counts.withColumn("base_failed", failed))
    limits = thresholds(rows.where("not base_failed"), lang, source).withColumnsRenamed({lang: "limit_lang", source: "limit_source"})
    same = F.col(lang).eqNullSafe(F.col("limit_lang")) & F.col(source).eqNullSafe(F.col("limit_source"))
    usual = F.lit(True)
    for ratio in RATIOS:
        usual = usual & (F.col(ratio) <= F.col(f"max_{ratio}"))
    return rows.join(limits, same, "left").select(*counts.columns, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The documents that pass all rules, with their columns as they are."""
    return judged(stage(measured(docs, text), "quality"), lang, source).where("kept").select(*docs.columns)
