"""Typing of scraped text: whole numbers, decimals, areas, power ratings, prices.

All functions map Columns to Columns with built-in Spark expressions, so they
stay inside whole-stage code generation.  Scraped values are dirty, so every
conversion yields NULL on unreadable text instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hunian.config import POWER_SENTINELS, PRICE_UNITS

# Every white-space character, by Python's str.isspace rule (the one int() and float() strip).
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
# Optional sign and ASCII digits only.
_WHOLE = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Number tokens of a price text: digits-dot-digits, else digits.
_PRICE_TOKEN = r"[0-9]+\.[0-9]+|[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Strip white space, including non-breaking and other Unicode spaces, from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_whole_number(c: Column | str) -> Column:
    """True when the trimmed text is an optional sign followed by ASCII digits."""
    return unicode_trim(c).rlike(_WHOLE)


def whole_number(c: Column | str) -> Column:
    """Trimmed text as a long; NULL unless it is a whole number that fits."""
    t = unicode_trim(c)
    return F.when(t.rlike(_WHOLE), t.try_cast("bigint"))


def is_decimal_number(c: Column | str) -> Column:
    return unicode_trim(c).rlike(_DECIMAL)


def decimal_number(c: Column | str) -> Column:
    """Trimmed text as a double; NULL unless it is a plain decimal number."""
    t = unicode_trim(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def strip_unit(c: Column | str, unit: str) -> Column:
    """Remove every occurrence of a unit word, keeping the rest verbatim."""
    return F.replace(_col(c), F.lit(unit), F.lit(""))


def area_m2(c: Column | str) -> Column:
    """Area text such as ``90 m²`` as a whole number of square metres."""
    return whole_number(strip_unit(c, "m²"))


def power_watt(c: Column | str, sentinels: tuple[str, ...] = POWER_SENTINELS) -> Column:
    """Power text such as ``2200 Watt`` as a double; the "other" sentinels give NULL."""
    c = _col(c)
    return F.when(~c.isin(*sentinels), decimal_number(strip_unit(c, "Watt")))


def price_unit_factor(harga: Column | str) -> Column:
    """Factor to millions of the first unit word found, case-sensitively, in unit order."""
    harga = _col(harga)
    expr = None
    for word, factor in PRICE_UNITS:
        cond = harga.contains(word)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr


def price_unit_word(harga: Column | str) -> Column:
    """The unit word that decides the factor, ``other`` when none, ``null`` for a null price."""
    harga = _col(harga)
    expr = F.when(harga.isNull(), F.lit("null"))
    for word, _ in PRICE_UNITS:
        expr = expr.when(harga.contains(word), F.lit(word))
    return expr.otherwise(F.lit("other"))


def price_number_text(harga: Column | str) -> Column:
    """Every number token of the text joined with '.', which reads a decimal comma as a point."""
    return F.array_join(F.regexp_extract_all(_col(harga), F.lit(_PRICE_TOKEN), F.lit(0)), ".")


def parse_price(harga: Column | str, exact: bool = False) -> Column:
    """Asking price in whole millions of rupiah, truncated toward zero.

    ``Rp 2,45 Miliar`` gives 2450 and ``Rp 700 Juta`` 700.  The default computes
    in double precision, as the dashboard always has, so ``Rp 2,01 Miliar`` gives
    2009; ``exact=True`` multiplies decimals and gives 2010.  Unknown units, no
    digits, and joined numbers that are not decimals (``1.250,5``) give NULL.
    """
    harga = _col(harga)
    text = price_number_text(harga)
    factor = price_unit_factor(harga)
    if exact:
        # decimal(30,10) times decimal(7,0) fits decimal(38,10) without rounding.
        number = text.try_cast("decimal(30,10)")
        product = F.try_multiply(number, factor.cast("decimal(7,0)"))
    else:
        product = text.try_cast("double") * factor.cast("double")
    return F.when(text.rlike(_DECIMAL), product.try_cast("bigint"))
