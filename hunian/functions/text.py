"""Address splitting, label recoding, flags and amenity lists as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hunian.config import (
    ESTATE_WORDS,
    FURNISHED_WORDS,
    FURNISHING_CODES,
    UNFURNISHED_WORDS,
)
from hunian.functions.parsing import unicode_trim


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def address_part(alamat: Column | str, index: int) -> Column:
    """Part ``index`` of the address split at every comma, untrimmed; NULL past the end."""
    return F.get(F.split(_col(alamat), ","), index)


def district(alamat: Column | str) -> Column:
    """District: the address text before its first comma, spaces and case kept."""
    return address_part(alamat, 0)


def city(alamat: Column | str) -> Column:
    """City: the second comma-separated part, NULL when the address has no comma."""
    return address_part(alamat, 1)


def in_city(kota: Column | str, target: str) -> Column:
    """Exact, untrimmed city match; a missing city is not a match."""
    return F.coalesce(_col(kota) == F.lit(target), F.lit(False))


def contains_any(text: Column | str, words: tuple[str, ...] = ESTATE_WORDS) -> Column:
    """1 when the lower-cased text contains any of the words, else 0 (NULL text included)."""
    low = F.lower(_col(text))
    cond = None
    for w in words:
        c = low.contains(w)
        cond = c if cond is None else (cond | c)
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def any_present(*cols: Column | str) -> Column:
    """1 when any of the columns is non-null, whatever its value, else 0."""
    return F.coalesce(*[_col(c) for c in cols]).isNotNull().cast("int")


def furnishing_label(
    text: Column | str,
    unfurnished: tuple[str, ...] = UNFURNISHED_WORDS,
    furnished: tuple[str, ...] = FURNISHED_WORDS,
) -> Column:
    """``Unfurnished`` / ``Furnished`` from free text, case-insensitive, untrimmed; else NULL."""
    low = F.lower(_col(text))
    return (F.when(low.isin(*unfurnished), F.lit("Unfurnished"))
            .when(low.isin(*furnished), F.lit("Furnished")))


def condition_label(text: Column | str, renovate: tuple[str, ...] = UNFURNISHED_WORDS) -> Column:
    """``Butuh renovasi`` for the renovation words, ``Bagus`` for anything else, NULL included."""
    low = F.lower(_col(text))
    return F.when(low.isin(*renovate), F.lit("Butuh renovasi")).otherwise(F.lit("Bagus"))


def furnishing_code(label: Column | str) -> Column:
    """Model code of a furnishing label: 1 Unfurnished, 2 Furnished, else NULL."""
    label = _col(label)
    expr = None
    for name, code in FURNISHING_CODES:
        expr = F.when(label == name, F.lit(code)) if expr is None else expr.when(label == name, F.lit(code))
    return expr.cast("int")


def furnishing_from_code(code: Column | str) -> Column:
    """Label of a whole code (1.0, 2.0); any other code is kept as its text, NULL stays NULL."""
    code = _col(code)
    expr = None
    for name, value in FURNISHING_CODES:
        cond = code == F.lit(float(value))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(code.cast("string"))


def amenity_list(fasilitas: Column | str) -> Column:
    """Distinct normalised amenities of one listing.

    The text is split at every comma; each piece is trimmed of white space
    (Unicode spaces included) and lower-cased, and empty pieces are dropped.
    """
    pieces = F.transform(F.split(_col(fasilitas), ","), lambda p: F.lower(unicode_trim(p)))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def is_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty or white space only."""
    c = _col(c)
    return c.isNotNull() & (unicode_trim(c) == F.lit(""))
