"""Rule-based quality filter whose limits adapt to the usual text of each language and source.

A few fixed base rules drop texts that are too short or repeat themselves.
All other limits come from the corpus: mergeable quantile sketches describe
how each measure is spread among the documents of a language and source, and
a document is dropped when it lies far outside.  Everything runs as Spark
expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcraft.llm.tables import let, stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Measures beyond the upper quartile by this many interquartile ranges are outliers.
FENCE = 6.0
# The limits of a whole language count as much as this many documents of a source.
PRIOR_DOCUMENTS = 50

# Least spread assumed for each measure, so that nearly constant measures keep some room.
MEASURES = {"symbols_per_word": 0.05, "capital_share": 0.03, "word_length": 0.5, "mark_share": 0.02}

_WHITE = r"[\x20\x09-\x0D]+"
_LEVELS = [0.25, 0.75]


def _covered(positions: Column, width: int) -> Column:
    """Words covered by windows that start at the given ascending positions."""
    def gaps(p: Column) -> Column:
        return F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width))))
    return F.aggregate(let(positions, gaps), F.lit(0), lambda total, x: total + x)


def _repeated_words(words: Column, width: int) -> Column:
    """Words inside windows of ``width`` words that occur more than once in ``words``."""
    def repeated(hashes: Column) -> Column:
        located = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"]))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _covered(let(located, starts), width))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) < width, 0).otherwise(let(windows, repeated))


def measure(docs: DataFrame) -> DataFrame:
    """Add the struct ``measures`` with counts of each text; a NULL text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words, REPEAT_WINDOW).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[!?;:\"(){}\[\]=+~^_@\\/]")).cast("long").alias("n_marks"))
    return docs.withColumn("measures", let(F.array_remove(F.split(text, _WHITE), ""), counts))


def _ratios() -> dict[str, Column]:
    m = F.col("measures")
    return {
        "symbols_per_word": m["n_symbols"] / m["n_words"], "capital_share": m["n_capitals"] / m["word_chars"],
        "word_length": m["word_chars"] / m["n_words"], "mark_share": m["n_marks"] / m["word_chars"],
    }


def _base_failed() -> Column:
    m = F.col("measures")
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _fences(sketches: DataFrame) -> DataFrame:
    """Upper limit of each measure from its sketch."""
    def limit(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in _LEVELS)
        return (high + FENCE * F.greatest(high - low, F.lit(MEASURES[name]))).alias(name)
    return sketches.select(
        *[c for c in sketches.columns if c not in MEASURES], F.struct(*map(limit, MEASURES)).alias("limits"))


def thresholds(measured: DataFrame) -> DataFrame:
    """Limits per ``lang`` and ``source``, taken from the documents that pass the base rules.

    Sketches of small groups say little, so limits lean on those of the merged
    sketches of the language, the more so the fewer documents a group has.
    """
    groups = stored(
        measured.where(~_base_failed()).select("lang", "source", *[r.alias(n) for n, r in _ratios().items()])
        .groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in MEASURES]),
        "quality-sketches")
    languages = _fences(groups.groupBy("lang").agg(*[F.kll_merge_agg_double(n).alias(n) for n in MEASURES]))
    languages = languages.select(F.col("lang").alias("language"), F.col("limits").alias("wide"))
    own = _fences(groups)
    weight = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)
    return own.join(languages, own["lang"].eqNullSafe(languages["language"])).select("lang", "source", F.struct(*[
        (weight * F.col("limits")[name] + (1 - weight) * F.col("wide")[name]).alias(name) for name in MEASURES]).alias("limits"))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows made by :func:`measure` that also hold ``lang`` and ``source``.

    ``measured`` is read twice, so store it first.  A document is kept when it
    passes the base rules and no measure exceeds the limit of its language and
    source; a value at the limit passes.  NULL languages and sources form
    groups of their own.  Empty texts fail the base rules.
    """
    limits = stored(thresholds(measured), "quality-limits").select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "limits")
    inside = F.lit(True)
    for name, ratio in _ratios().items():
        inside &= ratio <= F.col("limits")[name]
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")), "left")
    return joined.withColumns({
        "base_failed": _base_failed(), "kept": ~_base_failed() & F.coalesce(inside, F.lit(True)),
    }).drop("limit_lang", "limit_source", "limits")
