"""Small helpers shared by the column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming raw cells: ASCII white space plus Unicode separators such as
# the no-break space. By default Spark's trim() removes only the space character.
EDGE_SPACE = " \t\n\x0b\f\r\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.btrim(col_of(c), F.lit(EDGE_SPACE))


def present(*values: tuple[Column, Column]) -> Column:
    """An array of the values whose condition, the first of each pair, holds. Spark compiles this;
    ``array_compact`` it interprets, together with all that its array is made of."""
    return F.flatten(F.array(*(F.when(holds, F.array(value)).otherwise(F.array()) for holds, value in values)))


def nullif_empty(c) -> Column:
    c = col_of(c)
    return F.when(c != "", c)
