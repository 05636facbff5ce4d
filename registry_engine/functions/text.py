"""Names, contacts and choice-list labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_term(term: str) -> str:
    """A LIKE pattern for 'contains the lower-cased term'.

    ``%`` and ``_`` in the term stay wildcards, as the search form has always
    treated them; a backslash is doubled so it stays a literal character.
    """
    return "%" + term.lower().replace("\\", "\\\\") + "%"


def name_matches(c: Column | str, term: str) -> Column:
    """Case-insensitive, accent-sensitive substring match; null never matches."""
    return F.lower(_col(c)).like(like_term(term))


def has_text(c: Column | str) -> Column:
    """Not null and not empty once spaces are trimmed (a tab counts as content)."""
    v = _col(c)
    return v.isNotNull() & (F.trim(v) != F.lit(""))


def has_visible_char(c: Column | str) -> Column:
    """Holds at least one character that is not Unicode whitespace (null is false)."""
    return F.coalesce(_col(c).rlike(r"(?U)\S"), F.lit(False))


def phone(ddd: Column | str, number: Column | str) -> Column:
    """Area code, a space, then the number; null if either part is null."""
    return F.concat(_col(ddd), F.lit(" "), _col(number))


def strip_blanks(c: Column | str) -> Column:
    """Text without leading and trailing spaces; null stays null."""
    return F.trim(_col(c))


def code_label(code: Column | str, name: Column | str) -> Column:
    """A ``code - name`` choice label; null if either part is null."""
    return F.concat(_col(code), F.lit(" - "), _col(name))


def label_code(label: Column | str) -> Column:
    """The code part of a choice label: the text before its first `` - ``."""
    return F.substring_index(_col(label), " - ", 1)
