"""Scalar column expressions: postcodes, eligibility flags, keyed randomness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.schema import MUTATION_SLOTS, NCB_CODE


def strip_quotes(col: Column) -> Column:
    """Postcode as text with every apostrophe removed; null stays null."""
    return F.translate(col.cast("string"), "'", "")


def _without_outer_space(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_postcode_text(col: Column) -> Column:
    """Postcode as text without apostrophes and surrounding white space; case kept."""
    return _without_outer_space(strip_quotes(col))


def shorten_postcode(col: Column, digits: int = 2) -> Column:
    """floor(code / 10^(4 - digits)) of the raw postcode read as a number.

    Quoted, unparsable, non-finite or null postcodes give 0; surrounding white
    space is ignored.
    """
    text = _without_outer_space(col)
    num = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    finite = num.isNotNull() & (F.abs(num) != F.lit(float("inf")))
    return F.when(finite, F.floor(num / F.lit(10.0 ** (4 - digits)))).otherwise(F.lit(0)).cast("bigint")


def postcode_digit(col: Column, i: int) -> Column:
    """Character at 0-based position i of the unquoted postcode; null past the end."""
    return F.nullif(F.substring(strip_quotes(col), i + 1, 1), F.lit(""))


def has_ncb_code(slots: list[str] = MUTATION_SLOTS, code: str = NCB_CODE) -> Column:
    """True when any mutation slot equals the no-claim code exactly (case-sensitive)."""
    return F.coalesce(F.array_contains(F.array(*[F.col(s) for s in slots]), F.lit(code)), F.lit(False))


def eligibility_flag(label: Column, marker: str) -> Column:
    """0 when the programme label contains ``marker`` (case-sensitive), else 1; null label gives null."""
    return F.when(label.isNull(), F.lit(None).cast("int")).otherwise((~label.contains(marker)).cast("int"))


def keyed_uniform(seed: int, *keys: Column) -> Column:
    """Uniform in [0, 1) from a hash of the seed and row keys.

    Depends only on the seed and the key values, so the draw is the same
    whatever the partitioning, row order or retry of a task.
    """
    h = F.xxhash64(F.lit(seed), *keys)
    # 53 random bits, as a double in [0, 1).
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def md5_uniform(seed: int, key: Column) -> Column:
    """Uniform in [0, 1) from md5 of seed and key text; reproducible in any SQL engine."""
    hex13 = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 13)
    return F.conv(hex13, 16, 10).cast("double") / F.lit(float(16**13))


def clip01(col: Column) -> Column:
    return F.least(F.greatest(col, F.lit(0.0)), F.lit(1.0))
