"""Parsing of feed text into typed values.

Feeds arrive as text and may hold anything.  With ANSI mode a plain ``cast``
fails the whole job on one bad value, so every parser here returns null for
text that is not a value of the wanted type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_all

# ISO 8601 date or date-time: date, optional time with optional seconds and a
# fraction of up to six digits, optional UTC offset or Z.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)
_WHOLE = r"^[+-]?[0-9]+$"
_SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def blank_or_null(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    col = _col(c)
    return col.isNull() | (strip_all(col) == "")


def whole_number(c: Column | str, type_: str = "bigint", strip: bool = True) -> Column:
    """Integer value of trimmed text made of digits only (``1.5``, ``abc`` -> null).

    The cast itself ignores ASCII white space and refuses fractions, so the
    full trim runs only for values the cast refuses."""
    col = _col(c)
    fast = col.try_cast(type_)
    if not strip:
        return fast
    t = strip_all(col)
    return F.coalesce(fast, F.when(t.rlike(_WHOLE), t.try_cast(type_)))


def decimal_text(c: Column | str, type_: str = "decimal(18,6)", strip: bool = True) -> Column:
    """Decimal value of trimmed text; ``nan``, ``inf`` and words give null."""
    col = _col(c)
    fast = col.try_cast(type_)
    return F.coalesce(fast, strip_all(col).try_cast(type_)) if strip else fast


def iso_timestamp(c: Column | str, strip: bool = True) -> Column:
    """Parse ISO date or date-time text (``T`` or space, optional fraction and
    offset).  Text without an offset is read as UTC (session time zone)."""
    t = strip_all(_col(c)) if strip else _col(c)
    return F.when(t.rlike(ISO_DATETIME), t.try_cast("timestamp"))


def iso_date(c: Column | str) -> Column:
    """Calendar date written at the start of ISO date or date-time text.

    The text must parse as a whole (``2024-02-30`` does not); the date is taken
    as written, before any offset is applied.
    """
    t = strip_all(_col(c))
    return F.when(iso_timestamp(t).isNotNull(), F.substring(t, 1, 10).try_cast("date"))


def pos_timestamp(c: Column | str, strip: bool = True) -> Column:
    """Date parse chain of point-of-sale uploads, first match wins:
    ISO date-time, ``yyyy-MM-dd``, ``d/M/yyyy`` (day first), ``M/d/yyyy``."""
    t = strip_all(_col(c)) if strip else _col(c)
    # Only text shaped like a slash date reaches the (exception-prone) parsers.
    slash = t.rlike(_SLASH_DATE)
    return F.coalesce(
        iso_timestamp(t, strip=False),
        F.when(slash, F.try_to_timestamp(t, F.lit("d/M/yyyy"))),
        F.when(slash, F.try_to_timestamp(t, F.lit("M/d/yyyy"))),
    )
