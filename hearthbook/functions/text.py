"""Column functions for text: PSNP numbers, captions, case-insensitive matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.functions.amounts import trimmed

# Count lines shown above report views.
SAVED_SUFFIX = " Households saved"
LOANS_SUFFIX = " Households obtained loans"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def psnp_clean(value: Column | str) -> Column:
    """One comparable form of a typed PSNP number.

    Trim surrounding white space, upper-case, then drop every 'PSNP-' that the text
    starts with and the white space behind it; an empty result or a null value gives
    null.  Leading zeros stay.
    """
    step = F.upper(trimmed(value))
    step = F.regexp_replace(step, r"^(PSNP-\s*)+", "")
    return F.when(step != "", step)


def is_blank(value: Column | str) -> Column:
    """Null, empty or only white space."""
    v = _col(value)
    return v.isNull() | (trimmed(v) == "")


def caption(count: Column | str, suffix: str) -> Column:
    """'<count><suffix>', for example '5 Households saved'."""
    return F.concat(_col(count).cast("string"), F.lit(suffix))


def contains_ci(column: Column | str, term: str) -> Column:
    """Case-insensitive literal substring test ('%' and '_' are plain characters)."""
    return F.lower(_col(column)).contains(F.lit(term.lower()))
