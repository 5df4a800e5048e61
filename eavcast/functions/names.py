"""Variable naming: qualified names, the column-name budget, option labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column-name budget of the statistics package, and the room kept for the
# longest suffix appended after shortening ('__99_pr' is 7 characters).
NAME_BUDGET = 64
SHORTEN_FROM = NAME_BUDGET - len("__99_pr")  # 57: names this long or longer are shortened

# Word abbreviations applied before vowel dropping, as (long, short) pairs.
ABBREVIATIONS = (("comportement_avec_partenaires_statut", "caps"),)

# Element types whose inputs are choice options.
CHOICE_TYPES = ("cb", "r", "c")

# Name endings that mark a free-text "name" field even under a choice element.
NOT_NOMINAL_ENDINGS = ("nom", "name")

VALUE_SUFFIX_SEP = "__"
PRECISION_SUFFIX = "_pr"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nominal(type_resp_inputs, text_fr, val, name) -> Column:
    """Choice option with a code or label, unless the name ends in 'nom'/'name' (any case)."""
    lname = F.lower(_col(name))
    ends = None
    for e in NOT_NOMINAL_ENDINGS:
        cond = lname.endswith(e)
        ends = cond if ends is None else (ends | cond)
    return (
        _col(type_resp_inputs).isin(*CHOICE_TYPES)
        & (_col(text_fr).isNotNull() | _col(val).isNotNull())
        & ~ends
    )


def is_date_name(name) -> Column:
    """A name containing 'date' in any case marks a date variable."""
    return F.lower(_col(name)).contains("date")


def qualify_name(name, val, nominal) -> Column:
    """``name__val`` for a coded choice option, else the bare name."""
    return F.when(
        _col(nominal) & _col(val).isNotNull(),
        F.concat(_col(name), F.lit(VALUE_SUFFIX_SEP), _col(val).cast("string")),
    ).otherwise(_col(name))


def shorten_name(qualname, shorten_from: int = SHORTEN_FROM,
                 abbreviations=ABBREVIATIONS) -> Column:
    """Fit a qualified name into the budget.

    Names shorter than ``shorten_from`` are kept.  Longer names get the word
    abbreviations, then lose every lower-case vowel that directly follows a
    character other than '_', in one left-to-right non-overlapping pass
    (so 'faire' becomes 'fir').  Upper-case vowels stay.
    """
    q = _col(qualname)
    short = q
    for long, abbr in abbreviations:
        short = F.replace(short, F.lit(long), F.lit(abbr))
    short = F.regexp_replace(short, r"([^_])[aeiou]", "$1")
    return F.when(F.length(q) < shorten_from, q).otherwise(short)


def option_label(text_fr, val, pos) -> Column:
    """Label of an option: its text, else its code, else its position, else '??'."""
    return F.coalesce(
        _col(text_fr), _col(val).cast("string"), _col(pos).cast("string"), F.lit("??")
    )
