"""Quality rules for whole texts: repetition and length, then divergence from known languages.

A document's character classes and its common words are compared with those of
each reference language by Jensen-Shannon distance.  Text that no reference
language resembles (symbols between words, capitals throughout, tables, word
lists) is rejected.  A text whose stated language has no reference is judged by
its character classes alone.  Short texts have unstable histograms, so each comparison
needs a minimum length.  Everything is DataFrame functions: one pass over the
texts, no shuffle, and work in proportion to a text's length.

Results on odd input: a null or empty text has no words, so it fails the base
rules; texts of any length are read whole; repeated rows each get their
verdict; an empty table gives an empty result.  Other columns are kept as they
are unless a result has the same name, which takes its place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"

# Shares of running text: capitals, white space, digits, symbols, everything else (lower-case letters, mostly).
CHARACTER_CLASSES = {
    "en": (0.016, 0.164, 0.002, 0.0005, 0.8175),
    "fr": (0.016, 0.164, 0.002, 0.0005, 0.8175),
    "de": (0.016, 0.152, 0.002, 0.0005, 0.8295),
    "es": (0.016, 0.160, 0.002, 0.0005, 0.8215),
}

# The commonest words of each language, as written inside sentences, with their shares of all words in running text.
COMMON_WORDS = {
    "en": {"the": 0.063, "of": 0.036, "and": 0.026, "to": 0.020, "a": 0.016, "in": 0.014, "is": 0.012, "that": 0.010},
    "fr": {"de": 0.063, "la": 0.037, "le": 0.025, "et": 0.020, "les": 0.016, "des": 0.014, "en": 0.012, "un": 0.010},
    "de": {"der": 0.063, "die": 0.036, "und": 0.026, "in": 0.020, "den": 0.016, "von": 0.014, "zu": 0.012, "das": 0.010},
    "es": {"de": 0.063, "la": 0.036, "que": 0.026, "el": 0.020, "en": 0.016, "y": 0.014, "los": 0.012, "se": 0.010},
}

RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
           "class_distance", "word_distance", "kept"]


def jensen_shannon(shares: Iterable[Column], reference: Iterable[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) between a row's shares and a fixed distribution without zeros."""
    terms = []
    for p, q in zip(shares, reference, strict=True):
        middle = (p + F.lit(q)) / 2
        own = F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        terms.append(own + F.lit(q) * F.log2(F.lit(q) / middle))
    return F.sqrt(F.greatest(F.lit(0.0), sum(terms[1:], terms[0]) / 2))


def text_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules need, and with ``_text`` and ``_words`` that they came from."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select("*", text.alias("_text"), F.array_remove(F.split(text, BLANKS + "+"), "").alias("_words"))
    # Hashes of all windows of 8 words: two neighbours at a time, then two pairs, then two fours.
    hashed = own.withColumn("_1", F.expr("transform(_words, w -> xxhash64(w))"))
    for n in (1, 2, 4):
        hashed = hashed.withColumn(f"_{2 * n}", F.expr(f"zip_with(_{n}, slice(_{n}, {n + 1}, size(_{n})), (a, b) -> xxhash64(a, b))"))
    windows = hashed.withColumn("_windows", F.expr("slice(_8, 1, greatest(0, size(_8) - 7))"))
    # Only texts with a repeated window sort theirs, to find the places of all windows that occur twice.
    windows = windows.withColumn("_sorted", F.expr(
        "CASE WHEN size(array_distinct(_windows)) < size(_windows) "
        "THEN sort_array(transform(_windows, (x, i) -> struct(x AS h, i AS p))) END"))
    windows = windows.withColumn("_places", F.expr(
        "sort_array(transform(filter(_sorted, (x, i) -> x.h <=> get(_sorted, i - 1).h OR x.h <=> get(_sorted, i + 1).h), x -> x.p))"))
    lines = windows.withColumn("_lines", F.expr(r"filter(split(_text, '\n'), x -> trim(BOTH ' \t\n\u000b\u000c\r' FROM x) <> '')"))
    return lines.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in RESULTS], "_text", "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        # A window adds the words up to the next one, 8 at most.
        F.expr("coalesce(aggregate(transform(_places, (p, i) -> least(8, coalesce(get(_places, i + 1) - p, 8))), "
               "0L, (total, x) -> total + x), 0L)").alias("n_repeat_words"))


def quality_rules(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", min_words: int = 20, max_repeated: int = 30,
                  min_chars: int = 400, max_class_distance: float = 0.2,
                  min_common: int = 100, max_word_distance: float = 0.25) -> DataFrame:
    """``docs`` with the rules' counts, distances and verdicts.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` per cent of them in 8-word windows found twice.  ``kept``:
    the base rules hold, and the nearest language's distances are within their
    limits where the text has ``min_chars`` characters or ``min_common`` words.
    Common words don't count against a text if ``lang_col``, where there is
    such a column, holds the code of a language without a reference.
    """
    counted = text_statistics(docs, text_col=text_col)
    kept_columns = [F.col(f"`{c}`") for c in counted.columns if c not in ("_text", "_words")]
    common = sorted({w for words in COMMON_WORDS.values() for w in words})
    listed = ", ".join(f"'{w}'" for w in common)
    found = counted.select(
        *kept_columns,
        F.length("_text").alias("_chars"),
        F.length(F.regexp_replace("_text", r"\P{Lu}+", "")).alias("_upper"),
        F.length(F.regexp_replace("_text", r"\P{Nd}+", "")).alias("_digits"),
        F.expr(f"filter(_words, w -> w IN ({listed}))").alias("_common"))
    shares = found.select(
        *kept_columns, "_chars",
        F.array(*[F.expr(f"size(filter(_common, x -> x = '{w}'))") / F.greatest("n_words", F.lit(1)) for w in common]).alias("_word_shares"),
        F.array(*[c / F.greatest("_chars", F.lit(1)) for c in (
            F.col("_upper"), F.col("_chars") - F.col("word_chars"), F.col("_digits"), F.col("n_symbols"),
            F.greatest(F.lit(0), F.col("word_chars") - F.col("_upper") - F.col("_digits") - F.col("n_symbols")),
        )]).alias("_class_shares"))

    def word_distance(reference: dict[str, float]) -> Column:
        own = [F.col("_word_shares")[common.index(w)] for w in reference]
        rest = F.greatest(F.lit(0.0), 1 - sum(own[1:], own[0]))
        return jensen_shannon([*own, rest], [*reference.values(), 1 - sum(reference.values())])

    classes = [F.col("_class_shares")[i] for i in range(5)]
    judged = shares.select(
        *kept_columns, "_chars",
        ((F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))).alias("base_failed"),
        F.least(*[jensen_shannon(classes, q) for q in CHARACTER_CLASSES.values()]).alias("class_distance"),
        F.least(*[word_distance(q) for q in COMMON_WORDS.values()]).alias("word_distance"))
    like_text = (F.col("_chars") < min_chars) | (F.col("class_distance") <= max_class_distance)
    like_words = (F.col("n_words") < min_common) | (F.col("word_distance") <= max_word_distance)
    if lang_col in docs.columns:
        code = F.lower(F.substring_index(lang_col, "-", 1))
        like_words |= F.coalesce(code.rlike("^[a-z]{2,3}$") & ~code.isin("und", *COMMON_WORDS), F.lit(False))
    # Always true, but not a function of the row: a filter on the verdict then stays behind this projection.  Pushed
    # down to the scan, it would spell out every step above once for each use.
    barrier = F.monotonically_increasing_id() >= 0
    return judged.withColumn("kept", ~F.col("base_failed") & like_text & like_words & barrier).drop("_chars")
