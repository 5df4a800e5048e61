"""Cell text cleaning for export, Latin-1 transliteration, strict date typing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = ";"
SEPARATOR_ESCAPE = "|"
TERMINATOR = "FIN"

# White space here is the ASCII set: space, tab, LF, VT, FF, CR (Java's \s).
# A no-break space is deliberately not white space.
_WS = r"[ \t\n\x0B\f\r]"
PROMPT_PATTERN = _WS + r"*\([Pp]r[^)]*\)"
TRAILING_COLON_PATTERN = _WS + r"*:" + _WS + r"*\z"

# Fixed transliteration to Latin-1: characters outside U+0000-U+00FF that get a
# readable replacement.  Every other character above U+00FF becomes '?'.
LATIN1_REPLACEMENTS = (
    ("œ", "oe"),
    ("Œ", "OE"),
    ("‘", "'"),
    ("’", "'"),
    ("“", '"'),
    ("”", '"'),
    ("–", "-"),
    ("—", "-"),
    ("…", "..."),
    ("€", "EUR"),
)

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape_separator(c, sep: str = SEPARATOR, escape: str = SEPARATOR_ESCAPE) -> Column:
    """Replace the field separator inside a cell."""
    return F.replace(_col(c), F.lit(sep), F.lit(escape))


def escape_controls(c) -> Column:
    """Write backslash, tab and line feed as the two-character \\\\, \\t, \\n."""
    out = F.replace(_col(c), F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    return F.replace(out, F.lit("\n"), F.lit("\\n"))


def strip_prompts(c) -> Column:
    """Remove '(Pr…)' / '(pr…)' up to the next ')', with the white space before it."""
    return F.regexp_replace(_col(c), PROMPT_PATTERN, "")


def strip_trailing_colon(c) -> Column:
    """Remove one colon at the very end of the cell, with the white space around it."""
    return F.regexp_replace(_col(c), TRAILING_COLON_PATTERN, "")


def clean_text(c) -> Column:
    """Cleaning of answer text: separator escaped, prompts and a final colon dropped."""
    return strip_trailing_colon(strip_prompts(escape_separator(c)))


def to_latin1(c) -> Column:
    """Transliterate to characters up to U+00FF; anything else becomes one '?' per code point."""
    out = _col(c)
    for src, dst in LATIN1_REPLACEMENTS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.regexp_replace(out, r"[^\x{0}-\x{FF}]", "?")


def export_cell(c) -> Column:
    """A cell as written to the delimited Latin-1 extract file."""
    return to_latin1(strip_trailing_colon(strip_prompts(escape_controls(escape_separator(c)))))


def strict_iso_date(c) -> Column:
    """Parse text that is exactly yyyy-MM-dd and a real calendar date; else NULL."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def _fold_udf():
    """The folding helper as a pandas UDF, built at call time.

    Built inside a function so that it is shipped to executors by value and
    needs nothing of this package installed there.
    """
    import unicodedata as ud

    def fold(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            decomposed = ud.normalize("NFD", v)
            return "".join(ch for ch in decomposed if not ud.combining(ch)).casefold()

        return s.map(one)

    return F.pandas_udf(fold, T.StringType())


def with_folded(df, src: str, out: str):
    """Add ``out``: ``src`` case-folded with accents removed (NFD, combining marks dropped).

    Plain ASCII values are folded with the native ``lower`` (identical to
    case folding on ASCII).  Only the remaining rows go through the
    Arrow-batched Python helper, so the common case never leaves the JVM.
    """
    ascii_only = F.col(src).rlike(r"^[\x{0}-\x{7F}]*\z")
    plain = df.where(ascii_only | F.col(src).isNull()).withColumn(out, F.lower(F.col(src)))
    other = df.where(~ascii_only).withColumn(out, _fold_udf()(F.col(src)))
    return plain.unionByName(other)


# DuckDB spellings of the same cleaning steps, used by the reference SQL of
# the cleaning, export and recoding queries.
_DUCK_WS = r"[ \t\n\x0B\f\r]"


def duck_clean_text(expr: str) -> str:
    e = f"replace({expr}, ';', '|')"
    e = f"regexp_replace({e}, '{_DUCK_WS}*\\([Pp]r[^)]*\\)', '', 'g')"
    return f"regexp_replace({e}, '{_DUCK_WS}*:{_DUCK_WS}*$', '')"


def duck_to_latin1(expr: str) -> str:
    e = expr
    for src, dst in LATIN1_REPLACEMENTS:
        e = "replace(" + e + ", '" + src + "', '" + dst.replace("'", "''") + "')"
    return "regexp_replace(" + e + ", '[^\\x{00}-\\x{FF}]', '?', 'g')"


def duck_export_cell(expr: str) -> str:
    e = f"replace({expr}, ';', '|')"
    e = f"replace({e}, chr(92), chr(92) || chr(92))"
    e = f"replace({e}, chr(9), chr(92) || 't')"
    e = f"replace({e}, chr(10), chr(92) || 'n')"
    e = f"regexp_replace({e}, '{_DUCK_WS}*\\([Pp]r[^)]*\\)', '', 'g')"
    e = f"regexp_replace({e}, '{_DUCK_WS}*:{_DUCK_WS}*$', '')"
    return duck_to_latin1(e)
