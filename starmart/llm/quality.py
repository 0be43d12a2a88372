"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits one source throws away another.  Here each measure of a text is
sketched per language and source, and a document fails where it lies far outside the middle
half of its own group.  The sketches merge, so a group with few documents borrows the sketch
of its language, or of the whole corpus.  Everything is built-in SQL functions: one light pass
for the sketches, one full pass for the verdicts, joined by the small table of thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast
from starmart.session import storage_root

SPACE = "\\x20\\x09-\\x0D"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Measure -> distance above the upper quartile that is always allowed, so that a group of
# nearly equal texts does not reject harmless differences.
MEASURES = {"symbol_share": 0.03, "capital_share": 0.15, "repeated_line_share": 0.3}
# Further allowance, in widths of the group's middle half.
WIDTHS = 4.0
# Groups with fewer documents use the sketch of their language, or of the corpus.
MIN_GROUP = 100
# Every text needs this many words, and at most this share of them in repeated windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Rows of thresholds (one per language and source) that may be broadcast; more are joined.
MAX_BROADCAST_GROUPS = 200_000


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once per row, also inside lambda functions."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column) -> Column:
    """The words of ``text``: runs of anything but ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def repeated_line_count(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def repeated_word_count(words: Column) -> Column:
    """Words inside a window of three words that occurs again in the same text.

    Windows are compared by 64-bit hash.  Texts without a repeated window, which most are,
    skip the sort that finds the positions.
    """

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            def again(x: Column, j: Column) -> Column:
                beside = [F.get(s, j - 1)["h"], F.get(s, j + 1)["h"]]
                return F.coalesce(x["h"] == beside[0], F.lit(False)) | F.coalesce(x["h"] == beside[1], F.lit(False))

            return F.filter(s, again)

        spans = F.transform(_let(placed, repeats), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    return _let(_let(words, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def _symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))


def measures(text: Column) -> dict[str, Column]:
    """The measures that follow the group, each a share between 0 and 1."""
    size = F.greatest(F.length(text), F.lit(1))
    lines = F.greatest(F.size(F.split(text, "\n")), F.lit(1))
    return {
        "symbol_share": _symbol_count(text) / size,
        "capital_share": F.regexp_count(text, F.lit("\\p{Lu}")) / size,
        "repeated_line_share": repeated_line_count(text) / lines,
    }


def _highest(sketch: Column, slack: float) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + WIDTHS * (high - low) + slack


def thresholds(docs: DataFrame, text_col: str = "text", group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The highest accepted value of each measure per pair of ``group_cols`` (null is a group).

    Returns columns ``g0``, ``g1`` and one per measure.
    """
    text = F.col(text_col)
    keys = [F.col(c).alias(f"g{i}") for i, c in enumerate(group_cols)]
    measured = docs.where(text.isNotNull()).select(*keys, *(m.cast("double").alias(n) for n, m in measures(text).items()))
    groups = measured.groupBy("g0", "g1").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]

    groups = groups.checkpoint()
    # One row for the whole corpus, as literals for the groups that need it.
    corpus = {} if groups.isEmpty() else groups.agg(*merged).select(*(_highest(F.col(n), s).alias(n) for n, s in MEASURES.items())).first().asDict()
    languages = groups.groupBy("g0").agg(*merged).select(F.col("g0").alias("language"), F.struct("n", *MEASURES).alias("wider"))
    joined = groups.join(languages, F.col("g0").eqNullSafe(F.col("language")), "left")

    def highest(name: str, slack: float) -> Column:
        own = F.when(F.col("n") >= MIN_GROUP, _highest(F.col(name), slack))
        wider = own.when(F.col("wider.n") >= MIN_GROUP, _highest(F.col("wider")[name], slack))
        return wider.otherwise(F.lit(corpus.get(name)).cast("double")).alias(name)

    return joined.select("g0", "g1", *(highest(n, s) for n, s in MEASURES.items()))


def _within(docs: DataFrame, limits: DataFrame, text: Column, groups: list[Column]) -> tuple[DataFrame, Column]:
    """``docs`` joined with the thresholds of their ``groups``, and the condition to pass them."""
    limits = bounded_broadcast(limits.select(F.struct(*limits.columns).alias("accepted_limits")), MAX_BROADCAST_GROUPS)
    limit = F.col("accepted_limits")
    same = [group.eqNullSafe(limit[f"g{i}"]) for i, group in enumerate(groups)]
    passes = F.lit(True)
    for name, value in measures(text).items():
        passes &= F.coalesce(value <= limit[name], F.lit(True))
    return docs.join(limits, same[0] & same[1], "left"), passes


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Measures and verdict of every row: its id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words, or with over half their words in repeated
    windows; a null text has no words and fails.  ``kept`` also asks that the text stays
    within the thresholds of its group.  Other columns are not read.
    """
    limits = thresholds(docs, text_col, group_cols).checkpoint()
    slim = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *(F.col(c).alias(f"k{i}") for i, c in enumerate(group_cols)))
    joined, passes = _within(slim, limits, F.col("text"), [F.col("k0"), F.col("k1")])
    text = F.col("text")
    counted = joined.select(
        "id",
        _let(
            word_list(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_word_count(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("w"),
        _symbol_count(text).cast("long").alias("n_symbols"),
        repeated_line_count(text).cast("long").alias("n_dup_lines"),
        passes.alias("passes"),
    )
    failed = (F.col("w.n_words") < MIN_WORDS) | (100 * F.col("w.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("w.n_words"))
    return counted.select(
        F.col("id").alias(id_col), "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"),
    )


def keep_good(docs: DataFrame, text_col: str = "text", group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns."""
    limits = thresholds(docs, text_col, group_cols).checkpoint()
    # The columns of ``docs`` stay together, so none of them can clash with the thresholds.
    row = F.col("row")
    text = F.coalesce(row[text_col], F.lit(""))
    joined, passes = _within(docs.select(F.struct("*").alias("row")), limits, text, [row[c] for c in group_cols])
    enough = _let(word_list(text), lambda w: (F.size(w) >= MIN_WORDS) & (100 * repeated_word_count(w) <= MAX_REPEATED_PERCENT * F.size(w)))
    return joined.where(passes & enough).select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are fit for training, with the measures behind each verdict."""
    storage_root(spark)
    return judge(spark.read.parquet(f"{source_dir}/documents.parquet"))
