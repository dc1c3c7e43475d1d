"""Text helpers shared by the scan and cleansing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that the log's loader reads as a missing value (a whole field, exact, case-sensitive).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Every character Unicode treats as white space when stripping a value at both ends:
# tab, line feed, vertical tab, form feed, carriage return, the four information
# separators, space, next line, no-break space, ogham space, the en quad to hair space
# range, line and paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove Unicode white space from both ends (NULL stays NULL).

    Trimming a long list of characters is slow and few texts need it; a look at the first
    and last character tells which.
    """
    c = col_of(c)
    padded = F.substring(c, 1, 1).isin(*WHITESPACE) | F.substring(c, -1, 1).isin(*WHITESPACE)
    return F.when(padded, F.btrim(c, F.lit(WHITESPACE))).otherwise(c)


def null_if_token(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """NULL when the whole value is one of ``tokens``, else the value unchanged."""
    c = col_of(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c: str | Column) -> Column:
    """The stripped value, or NULL when nothing is left."""
    s = strip(c)
    return F.when(F.length(s) > 0, s)
