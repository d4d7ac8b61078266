"""Text columns: yes/no flags, header names, join keys, city/state and amount/action cells,
Unicode compatibility normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from claimlens.functions.common import col_of, strip_space

# Spellings of a set and an unset yes/no flag, compared after trimming and lower-casing.
TRUE_WORDS = ["y", "yes", "t", "true", "on", "1"]
FALSE_WORDS = ["n", "no", "f", "false", "off", "0", ""]

# A trailing two-letter state code, after white space or a comma and white space.
CITY_STATE = r"(?s)^(.*?),?\s+([A-Z]{2}) *$"

# An amount inside fused amount/action text: optional $, grouped or plain digits, optional
# fraction.
AMOUNT_IN_TEXT = r"\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?"


def parse_flag(c) -> Column:
    """Yes/no text to BOOLEAN: true and false spellings map, anything else is null."""
    t = F.lower(strip_space(c))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def clean_name(c) -> Column:
    """Header label to a snake-case name: runs of non-alphanumerics become one underscore,
    edge underscores go, lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(col_of(c), "[^A-Za-z0-9]+", "_"), "^_+|_+$", ""))


def clean_key(c) -> Column:
    """Join key cleaning: strip edge white space of every kind and lower-case."""
    return F.lower(strip_space(c))


def split_city_state(c) -> tuple[Column, Column]:
    """(city, state_code) from a combined cell; state_code is null without a trailing
    upper-case two-letter code, in which case city is the trimmed text."""
    c = col_of(c)
    has = c.rlike(CITY_STATE)
    city = F.when(has, strip_space(F.regexp_extract(c, CITY_STATE, 1))).otherwise(strip_space(c))
    code = F.when(has, F.regexp_extract(c, CITY_STATE, 2))
    return city, code


def split_amount_text(c) -> tuple[Column, Column]:
    """(amount, action) from fused text: the first amount, and the text with every amount
    removed, trimmed (null when empty)."""
    c = col_of(c)
    first = F.regexp_extract(c, AMOUNT_IN_TEXT, 0)
    amount = F.when(first != "", F.regexp_replace(first, "[$,]", "").try_cast("decimal(18,2)"))
    rest = strip_space(F.regexp_replace(c, AMOUNT_IN_TEXT, ""))
    return amount, F.when(rest != "", rest)


def collapse_appeal(c) -> Column:
    """Free-text appeal flag: any text containing yes (any case) becomes Yes."""
    c = col_of(c)
    return F.when(F.lower(c).contains("yes"), F.lit("Yes")).otherwise(c)


def collapse_paid_flag(c) -> Column:
    """Free-text paid flag: exactly N/A becomes null, null or empty becomes No."""
    c = col_of(c)
    return F.when(c.isNull() | (c == ""), F.lit("No")).when(c == "N/A", F.lit(None)).otherwise(c)


@pandas_udf(T.StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC normal form; Spark has no built-in for it, so it runs Arrow-batched."""
    return values.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)
