"""Share capital: text with a decimal comma (``15000,00``) or a decimal dot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER = r"^[0-9]+([.,][0-9]+)?\z"


def parse_capital(c: Column | str, decimal_comma: bool = True) -> Column:
    """Capital as a double, or null when the trimmed text is not a plain number.

    A plain number is digits with at most one decimal comma or dot
    (``1500,50`` is 1500.5).  Thousands separators (``1.000,00``), ``n/d`` and
    blanks are unparsable.  With ``decimal_comma=False`` the text is cast as
    it stands, so only dot decimals (and the cast's other forms) parse.
    """
    v = F.trim(F.col(c) if isinstance(c, str) else c)
    if not decimal_comma:
        return v.try_cast("double")
    return F.when(v.rlike(_PLAIN_NUMBER), F.translate(v, ",", ".").try_cast("double"))


def capital_decimal(c: Column | str) -> Column:
    """Parsable capital as an exact ``DECIMAL(38,10)``; null if unparsable or too large."""
    v = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(v.rlike(_PLAIN_NUMBER), F.translate(v, ",", ".").try_cast("decimal(38,10)"))
