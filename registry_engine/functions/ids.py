"""Establishment IDs: an 8-digit root, a 4-digit order and 2 check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the standard modulus-11 check digits of the 14-digit company ID:
# the first digit weighs the 12 base digits, the second also the first digit.
FIRST_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_id(basico: Column | str, ordem: Column | str, dv: Column | str) -> Column:
    """The 14-character ID: parts zero-padded to 8, 4 and 2; null if any part is null."""
    return F.concat(
        F.lpad(_col(basico), 8, "0"), F.lpad(_col(ordem), 4, "0"), F.lpad(_col(dv), 2, "0"))


def formatted_id(full: Column | str) -> Column:
    """A full ID masked as ``00.000.000/0000-00``."""
    v = _col(full)
    return F.concat(
        F.substring(v, 1, 2), F.lit("."), F.substring(v, 3, 3), F.lit("."),
        F.substring(v, 6, 3), F.lit("/"), F.substring(v, 9, 4), F.lit("-"),
        F.substring(v, 13, 2))


def _weighted_sum(digits: Column, weights: tuple[int, ...]) -> Column:
    """Sum of ``digits[i] * weights[i]`` as one compact array expression."""
    pairs = F.zip_with(digits, F.array(*[F.lit(w) for w in weights]), lambda d, w: d * w)
    return F.aggregate(pairs, F.lit(0), lambda acc, x: acc + x)


def _digit_of(total: Column) -> Column:
    """The check digit of a weighted sum: 0 when ``sum mod 11`` is 0 or 1, else ``11 - r``.

    Written as ``((11 - r) mod 11) mod 10`` so the sum is referenced once.
    """
    return ((F.lit(11) - total % 11) % 11) % 10


def expected_check_digits(basico: Column | str, ordem: Column | str) -> Column:
    """The two check digits the modulus-11 rule gives, as text.

    Null unless the root is exactly 8 ASCII digits and the order exactly 4.
    The digits are an array and the weighted sums array aggregates, which
    keeps the expression small however often the optimizer inlines it.
    """
    b, o = _col(basico), _col(ordem)
    base = F.concat(b, o)
    digits = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.substring(base, i, 1).cast("int"))
    first = _digit_of(_weighted_sum(digits, FIRST_DIGIT_WEIGHTS))
    second = _digit_of(_weighted_sum(digits, SECOND_DIGIT_WEIGHTS[:12]) + first * SECOND_DIGIT_WEIGHTS[12])
    valid = b.rlike(r"^[0-9]{8}\z") & o.rlike(r"^[0-9]{4}\z")
    return F.when(valid, F.concat(first.cast("string"), second.cast("string")))
