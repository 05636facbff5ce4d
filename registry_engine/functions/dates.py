"""Registry dates: ``YYYYMMDD`` text, sometimes ``YYYY-MM-DD`` or padded with blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT = r"^[0-9]{8}\z"
_DASHED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_registry_date(c: Column | str) -> Column:
    """Date of a registry value, or null.

    The value is trimmed of blanks and read as ``YYYYMMDD`` or ``YYYY-MM-DD``;
    anything else (empty, ``0``, ``00000000``, a bare year, an impossible day)
    is null.  The shape is checked first so the parser never sees a looser form.
    """
    v = F.trim(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(v.rlike(_COMPACT), F.try_to_date(v, "yyyyMMdd"))
        .when(v.rlike(_DASHED), F.try_to_date(v, "yyyy-MM-dd"))
    )


def registry_year(c: Column | str) -> Column:
    """Year of a registry date as a long, or null."""
    return F.year(parse_registry_date(c)).cast("long")
