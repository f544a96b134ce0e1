"""Rule-based quality filter whose thresholds follow the texts of each language and source.

Fixed rules reject texts that are too short or repeat themselves.  For the other measures, KLL
sketches per language and source give the usual range; a text outside of it by several times its
width is rejected.  Sketches merge, so the fewer texts a source has, the more the range of its language counts.  A source with
much junk would widen its own range, so none allows more than the median source of its language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.common import packed, unpacked, words, written

#: Anything but a symbol; what is left of a text without it are its symbols.
SYMBOLS = r"[^#*$%&|<>]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Words in a row that count as repeated if the text has them twice.
WINDOW = 8
#: Per measure: how far outside the usual range is allowed at least, where the range is narrow.
SLACK = {"word_length": 1.5, "symbol_share": 0.02, "upper_share": 0.1, "dup_line_share": 0.35,
         "echo_share": 0.1}
#: Allowed distance from the quartiles, in quartile ranges.
REACH = 4.0
#: With so many texts of a language, a source's own range counts as much as that of the whole language.
EVEN_TEXTS = 200


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def text_measures(df: DataFrame, text: Column) -> DataFrame:
    """Add the words of each text and the plain counts that its filters need."""
    body = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(body, "\n", -1), lambda line: F.rlike(line, F.lit(WORD_CHAR)))
    return (df.withColumn("words", words(text)).withColumn("lines", filled)
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("n_echoes", F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))).cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(body, SYMBOLS, "")).cast("long"))
            .withColumn("n_upper", F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long"))
            .withColumn("n_lines", F.size("lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")))


def repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in a window that the text has twice.

    Hashes of 2, 4 and then 8 words in a row are built from each other.  Only texts in which one
    of the last kind returns are looked at further: equal hashes become neighbours when sorted.
    """
    # Entries near the end cover fewer words and so equal no other.
    for step, old, new in ((1, "words", "pairs"), (2, "pairs", "fours"), (4, "fours", "eights")):
        df = df.withColumn(new, F.transform(old, lambda x, i: F.xxhash64(x, F.get(old, i + step))))
    at = F.transform("eights", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    df = df.withColumn("sorted", F.when(F.size(F.array_distinct("eights")) < F.size("eights"), F.sort_array(at)))
    again = F.filter("sorted", lambda x, i: (x["hash"] == F.get("sorted", i + 1)["hash"])
                     | (x["hash"] == F.get("sorted", i - 1)["hash"]))
    df = df.withColumn("starts", F.sort_array(F.transform(again, lambda x: x["at"])))
    new_words = F.transform("starts", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - x, F.lit(WINDOW))))
    total = F.aggregate(new_words, F.lit(0), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Per ``group`` (language and source): the lowest and highest value allowed of each measure."""
    own = measured.groupBy("group").agg(
        F.count("*").alias("texts"), *[F.kll_sketch_agg_double(m).alias(m) for m in SLACK])
    own = written(own, "quality-sketches")
    merged = own.groupBy(F.struct("group.lang").alias("language")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in SLACK])
    both = own.withColumn("language", F.struct("group.lang")).join(merged, "language")
    own_part = F.col("texts") / (F.col("texts") + EVEN_TEXTS)
    limits = []
    for measure, slack in SLACK.items():
        lows, highs = [], []
        for sketch in (measure, f"all_{measure}"):
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            reach = F.greatest(REACH * (high - low), F.lit(slack))
            lows.append(low - reach)
            highs.append(high + reach)
        limits += [(own_part * own + (1 - own_part) * whole).alias(f"{end}_{measure}")
                   for end, (own, whole) in (("low", lows), ("high", highs))]
    own_limits = written(both.select("group", "language", *limits), "quality-limits")
    # The lower median of the highest values and the upper one of the lowest: of two sources, the stricter.
    middle = own_limits.groupBy("language").agg(
        *[(-F.percentile_approx(-F.col(f"low_{m}"), 0.5)).alias(f"mid_low_{m}") for m in SLACK],
        *[F.percentile_approx(f"high_{m}", 0.5).alias(f"mid_high_{m}") for m in SLACK])
    return written(own_limits.join(middle, "language").select(
        "group", *[F.greatest(f"low_{m}", f"mid_low_{m}").alias(f"low_{m}") for m in SLACK],
        *[F.least(f"high_{m}", f"mid_high_{m}").alias(f"high_{m}") for m in SLACK]), "quality-ranges")


def judge_quality(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Add the counts of each whole text, ``base_failed`` (a fixed rule rejects it) and ``kept``.

    Counts: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    that repeat an earlier one; blank lines don't count) and ``n_repeat_words`` (words in 8-word windows
    that the text has more than once).  A null or empty text has zeros and fails.  Null languages
    and sources are groups of their own.  Length of words, and the shares of symbols, capitals, repeated
    lines and words that repeat the one before them must lie in the usual range of the group, and in that
    of the median source of its language.
    """
    group = F.struct(F.col(lang).alias("lang"), F.col(source).alias("source"))
    measured = repeated_words(text_measures(packed(df, text=F.col(text), group=group), F.col("text")))
    measured = written(measured.select("row", "group", "n_words", "word_chars", "n_symbols", "n_upper",
                                       "n_echoes", "n_lines", "n_dup_lines", "n_repeat_words"), "quality-measures")
    measured = (measured.withColumn("word_length", _ratio("word_chars", "n_words"))
                .withColumn("symbol_share", _ratio("n_symbols", "word_chars"))
                .withColumn("upper_share", _ratio("n_upper", "word_chars"))
                .withColumn("echo_share", _ratio("n_echoes", "n_words"))
                .withColumn("dup_line_share", _ratio("n_dup_lines", "n_lines")))
    usual = F.lit(True)
    for measure in SLACK:
        usual &= F.col(measure).between(F.col(f"low_{measure}"), F.col(f"high_{measure}"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return unpacked(measured.join(usual_ranges(measured), "group"), **{c: c for c in counts},
                    base_failed=failed, kept=~failed & usual)
