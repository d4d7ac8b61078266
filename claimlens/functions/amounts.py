"""Money columns: NaN handling, exact sums, free-text amount parsing and dimension values.

Amounts arrive as doubles that hold whole cents. Sums go through DECIMAL so they are exact
and independent of partitioning; the result is cast back to DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions.common import col_of, strip_space

MONEY = "decimal(18,2)"

# A token of a free-text amount: a run of digits, commas and points, optionally followed
# by a lower-case thousand (k) or million (m) suffix, at the start of the text or after
# white space or a dollar sign. Group 2 is the token.
AMOUNT_TOKEN = r"(^|[\s\p{Z}$])([0-9.,]+[km]?)"
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
# One dollar amount with well-formed thousands groups, the most common cell shape.
SINGLE_DOLLAR = r"^\$?[0-9]{1,3}(,[0-9]{3})*(\.[0-9]+)?$"
# What a token must look like once commas and the suffix are removed.
TOKEN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL; Spark orders NaN above every number, so it must not survive."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def exact_sum(c) -> Column:
    """Sum of a cents-valued DOUBLE column, computed exactly as DECIMAL, returned as DOUBLE."""
    return F.sum(col_of(c).cast(MONEY)).cast("double")


def parse_amount(c) -> Column:
    """Parse a free-text money cell to DECIMAL(18,2).

    A trimmed plain number (optional minus, digits, optional fraction) is taken as is, so
    negatives survive for the negative-amount rule. Otherwise every token (see
    ``AMOUNT_TOKEN``) has its commas removed and its k/m suffix applied; a malformed token
    makes the whole cell null, and the cell's value is the smallest token. Rounded half to
    even to cents; null when nothing parses.
    """
    return parse_stripped_amount(strip_space(c))


def parse_stripped_amount(trimmed: Column) -> Column:
    """:func:`parse_amount` of text without white space at its edges."""
    plain = trimmed.try_cast("decimal(30,8)")
    tokens = F.regexp_extract_all(trimmed, F.lit(AMOUNT_TOKEN), 2)

    def number(tok: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(tok, ",", ""), "[km]$", "")

    def scale(tok: Column) -> Column:
        return (
            F.when(tok.endswith("k"), F.lit(1000))
            .when(tok.endswith("m"), F.lit(1000000))
            .otherwise(F.lit(1))
            .cast("decimal(7,0)")
        )

    values = F.transform(tokens, lambda t: number(t).try_cast("decimal(30,8)") * scale(t))
    malformed = F.exists(tokens, lambda t: ~number(t).rlike(TOKEN_NUMBER))
    from_tokens = F.when(~malformed, F.array_min(values))
    # Common shapes (a plain number, or one dollar amount with thousands commas) take a
    # direct path; only other text goes through the token list.
    single = F.regexp_replace(trimmed, "[$,]", "").try_cast("decimal(30,8)")
    chosen = (
        F.when(trimmed.rlike(PLAIN_NUMBER), plain)
        .when(trimmed.rlike(SINGLE_DOLLAR), single)
        .otherwise(from_tokens)
    )
    return F.bround(chosen, 2).try_cast(MONEY)


def parse_money_text(c) -> Column:
    """Parse lookup money or count text: drop every $, comma and white space; what remains
    must be an optional minus, digits and an optional fraction, else null. DECIMAL(18,2)."""
    c = col_of(c)
    stripped = F.regexp_replace(c, r"[$,\s\p{Z}]", "")
    return F.when(
        stripped.rlike(PLAIN_NUMBER), F.bround(stripped.try_cast("decimal(30,8)"), 2).try_cast(MONEY)
    )


def strip_state_key(c) -> Column:
    """Lookup key cleaning: drop a leading byte-order mark and surrounding white space."""
    c = col_of(c)
    return F.regexp_replace(c, r"^\x{FEFF}?[\s\p{Z}]*|[\s\p{Z}]+$", "")
