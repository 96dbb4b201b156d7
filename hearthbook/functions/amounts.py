"""Column functions for amounts stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type used for amounts: six decimal places, room for 22 integer digits.
AMOUNT_TYPE = "decimal(28,6)"

# A decimal number as text, after trimming surrounding white space: optional sign,
# ASCII digits with an optional '.' fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(value: Column | str) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_col(value), r"^\s+|\s+$", "")


def is_decimal_text(value: Column | str) -> Column:
    """True when the text is a decimal number, false when it is not, null for null."""
    return trimmed(value).rlike(DECIMAL_TEXT)


def is_amount(value: Column | str) -> Column:
    """True when the text is a decimal number that fits the amount type, null for null."""
    fits = is_decimal_text(value) & trimmed(value).try_cast(AMOUNT_TYPE).isNotNull()
    return F.when(_col(value).isNotNull(), fits)


def parse_amount(
    value: Column | str, guard: Column | None = None, strict: bool = True
) -> Column:
    """Text amount to ``decimal(28,6)``, rounded half away from zero.

    Only rows where ``guard`` holds are parsed; others give null, so text stored
    under other measures can never fail a report, whatever order the optimizer
    evaluates predicates in.  A guarded value that is not a number, or a number too
    large for the type, fails the job with ``strict`` and otherwise becomes null.
    """
    text = trimmed(value)
    exact = text.try_cast(AMOUNT_TYPE)
    parsed = F.when(text.rlike(DECIMAL_TEXT) & exact.isNotNull(), exact)
    if strict:
        parsed = parsed.when(
            text.isNotNull(),
            F.raise_error(F.concat(F.lit("amount is not a decimal number in range: '"), _col(value), F.lit("'"))),
        )
    return parsed if guard is None else F.when(guard, parsed)


def as_double(amount: Column | str) -> Column:
    return _col(amount).cast("double")


def plain_number(amount: Column | str) -> Column:
    """Fixed-point text of a number, rounded half away from zero to 6 decimals.

    No exponent and no thousands separators; trailing fractional zeros and then a
    trailing '.' are removed, so 1e10 gives '10000000000' and 20.0 gives '20'.
    """
    text = _col(amount).cast("decimal(38,6)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
