"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip removes by default (str.isspace).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
              "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip_all(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines...)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def python_title(c: Column | str) -> Column:
    """Title-case the way Python's ``str.title`` does.

    A letter is upper-cased when it follows a non-letter (or starts the text),
    every other letter is lower-cased: ``t-shirt`` -> ``T-Shirt``,
    ``o'brien 3d`` -> ``O'Brien 3D``.  Spark's ``initcap`` only capitalises
    after spaces, hence the split on letter boundaries.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(F.lower(col), r"(?<=[^\p{L}])")
    return F.array_join(
        F.transform(pieces, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))),
        "",
    )
