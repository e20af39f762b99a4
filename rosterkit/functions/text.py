"""Text clean-up shared by the table and message operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, ideographic space U+3000 included.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Trim white space of any script from both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def nullif_empty(c: Column) -> Column:
    """Turn an empty string into null."""
    return F.when(c == "", F.lit(None)).otherwise(c)
