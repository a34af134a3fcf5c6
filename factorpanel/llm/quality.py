"""Quality rules for texts, in DataFrame expressions only.

A text that passes the base rules is compared with what ordinary prose looks like in a
few languages: a histogram of character classes and one of common words. The distance
is the Jensen-Shannon distance to the nearest language. Short texts have noisy
histograms, so each comparison needs a minimum number of words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from factorpanel.llm.storage import stored

WINDOW = 5

#: Shares of lower-case letters, capitals, white space, digits, punctuation and other characters.
CHARACTER_SHARES = {
    "en": (0.775, 0.025, 0.165, 0.004, 0.029, 0.002),
    "de": (0.785, 0.030, 0.150, 0.004, 0.029, 0.002),
    "fr": (0.772, 0.026, 0.165, 0.004, 0.031, 0.002),
    "es": (0.778, 0.024, 0.163, 0.004, 0.029, 0.002),
}
#: Shares of the commonest words among all words of running text.
WORD_SHARES = {
    "en": {"the": 0.060, "of": 0.032, "and": 0.027, "to": 0.024, "in": 0.019, "is": 0.011, "that": 0.010,
           "was": 0.009, "for": 0.009, "with": 0.007},
    "de": {"der": 0.045, "die": 0.040, "und": 0.027, "den": 0.014, "in": 0.018, "von": 0.011, "zu": 0.010,
           "das": 0.011, "mit": 0.009, "sich": 0.008},
    "fr": {"de": 0.055, "la": 0.032, "le": 0.024, "et": 0.020, "les": 0.018, "des": 0.014, "en": 0.013,
           "un": 0.010, "une": 0.009, "que": 0.009},
    "es": {"de": 0.057, "la": 0.034, "que": 0.026, "el": 0.024, "en": 0.022, "y": 0.020, "los": 0.014,
           "se": 0.010, "las": 0.010, "una": 0.008},
}
#: Greatest distance to the nearest language, and words from which it counts.
MAX_CHARACTER_DISTANCE, CHARACTER_WORDS = 0.20, 50
MAX_WORD_DISTANCE, WORD_WORDS = 0.30, 100


def js_distance(shares: Column, reference: Sequence[float]) -> Column:
    """Square root of the Jensen-Shannon divergence, in bits, of two histograms."""
    def part(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(F.lit(0.0))

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)),
                       lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    total = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _nearest(shares: Column, references: Sequence[Sequence[float]]) -> Column:
    return F.array_min(F.array(*(js_distance(shares, r) for r in references)))


def _words(text: str) -> Column:
    """The runs between spaces and the control characters from tab to carriage return."""
    spaced = F.col(text)
    for space in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _without(text: str, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def quality(docs: DataFrame) -> DataFrame:
    """Word and line counts of each row of ``docs`` (doc_id, text), and whether to keep it.

    Words are runs without white space. n_dup_lines counts lines with a word that equal
    an earlier line, n_repeat_words the words in 5-word windows that the text has more
    than once. base_failed marks texts under 10 words or with over 20 % repeated words;
    kept also asks for distances within the limits. A null text counts as empty and so
    fails. Every row gives one row, repeated ones too; further columns are ignored.
    """
    common = sorted({w for shares in WORD_SHARES.values() for w in shares})
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text",
        _words("text").alias("words"),
        F.expr(r"filter(split(text, '\n'), x -> x RLIKE '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.regexp_replace("text", r"\p{Ll}+", "").alias("rest"))
    counted = counted.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"), F.length("text").alias("n_chars"), "rest",
        F.length("rest").cast("long").alias("n_rest"), _without("rest", r"[\x20\x09-\x0D]+").alias("no_blanks"),
        _without("rest", "[#*$%&|<>]+").alias("no_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"""CASE WHEN size(words) > {WINDOW} THEN transform(sequence(0, size(words) - {WINDOW}),
            i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))})) ELSE array() END""").alias("windows"),
        F.expr(f"filter(words, w -> lower(w) IN ({', '.join(map(repr, common))}))").alias("common"))
    # Sorted windows with their positions, where any repeats: equal ones are neighbours.
    counted = counted.select(
        "*", F.expr("""CASE WHEN size(array_distinct(windows)) < size(windows)
            THEN sort_array(transform(windows, (h, i) -> struct(h, i))) ELSE array() END""").alias("places"),
        F.expr("transform(common, w -> lower(w))").alias("found"),
        _without("rest", r"\p{Lu}+").alias("no_capitals"), _without("rest", r"\d+").alias("no_digits"),
        _without("rest", r"""[.,;:'"!?()’«»„“”–-]+""").alias("no_points"))
    counted = counted.select(
        "*", F.expr("""sort_array(transform(filter(places, (x, i) -> (i > 0 AND places[greatest(i - 1, 0)].h = x.h)
            OR (i < size(places) - 1 AND places[least(i + 1, size(places) - 1)].h = x.h)), x -> x.i))""").alias("repeated"),
        F.array(*((x / F.greatest("n_chars", F.lit(1))).cast("double") for x in (
            F.col("n_chars") - F.col("n_rest"), F.expr("n_rest - no_capitals"), F.expr("n_rest - no_blanks"),
            F.expr("n_rest - no_digits"), F.expr("n_rest - no_points"),
            F.expr("no_capitals + no_blanks + no_digits + no_points - 3 * n_rest")))).alias("classes"),
        F.array(*((x / F.greatest("n_words", F.lit(1))).cast("double") for x in (
            *(F.size("found") - F.size(F.array_remove("found", w)) for w in common),
            F.col("n_words") - F.size("found")))).alias("shares"))
    references = [[s.get(w, 0.0) for w in common] + [1 - sum(s.values())] for s in WORD_SHARES.values()]
    judged = counted.select(
        "doc_id", "n_words", F.expr("n_chars - n_rest + no_blanks").alias("word_chars"),
        F.expr("n_rest - no_symbols").alias("n_symbols"), "n_dup_lines",
        F.expr(f"""aggregate(repeated, struct({-WINDOW} AS last, 0L AS n),
            (a, i) -> struct(i AS last, a.n + least({WINDOW}, i - a.last) AS n), a -> a.n)""").alias("n_repeat_words"),
        _nearest(F.col("classes"), list(CHARACTER_SHARES.values())).alias("character_distance"),
        _nearest(F.col("shares"), references).alias("word_distance"))
    judged = judged.withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
    ordinary = ((F.col("n_words") < CHARACTER_WORDS) | (F.col("character_distance") <= MAX_CHARACTER_DISTANCE)) & (
        (F.col("n_words") < WORD_WORDS) | (F.col("word_distance") <= MAX_WORD_DISTANCE))
    # Stored, as a filter on the verdict would otherwise repeat all that it is made of in the plan.
    return stored(judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ordinary).alias("kept"), "character_distance", "word_distance"), "quality")
