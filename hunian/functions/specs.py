"""Reading the crawler's specification lists.

A crawl line describes a house as a list literal of key/value pairs, in list or
tuple brackets, each string single-quoted or double-quoted when it holds a
single quote::

    [('Luas Tanah', '90 m²'), ('Kamar Tidur', '3')]
    [['ID Iklan', 'hos100000001'], ['Konsep dan Gaya Rumah', "Rumah 'Joglo'"]]

A literal is readable only when the whole text is such a list.  One regular
expression pass rewrites every pair ``('k', 'v')`` as ``\\x00k\\x01v\\x02``; the
text is a readable list exactly when what remains is brackets, commas and
spaces around those marked pairs, which a second, linear pattern checks.
Keys and values are then cut out at the markers with plain string functions,
so the work stays in the JVM and never parses a general literal language.
Texts that already contain the three marker characters are unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hunian.config import ATTRIBUTE_COLUMNS

_KEY, _SEP, _END = "\u0000", "\u0001", "\u0002"
_STRINGS = r"""\s*(?:'([^']*)'|"([^"]*)")\s*,\s*(?:'([^']*)'|"([^"]*)")\s*,?\s*"""
# One pair in parentheses (key in group 1 or 2, value in 3 or 4) or in brackets (5 or 6, 7 or 8).
_PAIR_GROUPS = r"\(" + _STRINGS + r"\)|\[" + _STRINGS + r"\]"
_MARKED_PAIR = r"\x00[^\x00-\x02]*\x01[^\x00-\x02]*\x02"
# A complete list of marked pairs; the empty list included.
_MARKED_LIST = r"^\s*\[\s*(?:" + _MARKED_PAIR + r"(?:\s*,\s*" + _MARKED_PAIR + r")*\s*,?\s*)?\]\s*$"
_MARKERS = r"[\x00-\x02]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marked_pairs(spec: Column | str) -> Column:
    """The text with every pair rewritten as key, value and end markers."""
    return F.regexp_replace(_col(spec), _PAIR_GROUPS, _KEY + "$1$2$5$6" + _SEP + "$3$4$7$8" + _END)


def _readable(spec: Column, marked: Column) -> Column:
    return F.coalesce(~spec.rlike(_MARKERS) & marked.rlike(_MARKED_LIST), F.lit(False))


def is_readable_spec(spec: Column | str) -> Column:
    """True when the text is a complete list literal of pairs; NULL text gives False."""
    spec = _col(spec)
    return _readable(spec, marked_pairs(spec))


def spec_problem(spec: Column | str) -> Column:
    """Why a list cannot be used: ``null``, ``empty``, ``unreadable``; NULL when it is readable."""
    spec = _col(spec)
    return (F.when(spec.isNull(), F.lit("null"))
            .when(spec == "[]", F.lit("empty"))
            .when(~is_readable_spec(spec), F.lit("unreadable")))


def spec_pairs(spec: Column | str) -> Column:
    """``array<struct<k, v>>`` of a readable list in order, verbatim; NULL for an unreadable one."""
    spec = _col(spec)
    marked = marked_pairs(spec)
    pieces = F.filter(F.split(marked, _END), lambda p: F.instr(p, _KEY) > 0)
    pairs = F.transform(pieces, lambda p: F.struct(
        F.substring_index(F.substring_index(p, _SEP, 1), _KEY, -1).alias("k"),
        F.substring_index(p, _SEP, -1).alias("v")))
    return F.when(_readable(spec, marked), pairs)


def normalise_key(key: Column | str) -> Column:
    """Column name of a specification key: lower case, each space replaced by '_'."""
    return F.translate(F.lower(_col(key)), " ", "_")


def pair_keys(pairs: Column) -> Column:
    return F.transform(pairs, lambda p: p["k"])


def pair_values(pairs: Column) -> Column:
    return F.transform(pairs, lambda p: p["v"])


def normalised_keys(keys: Column | str) -> Column:
    return F.transform(_col(keys), normalise_key)


def first_value(norm_keys: Column, values: Column, name: str) -> Column:
    """Value of the first pair whose normalised key equals ``name``; NULL when absent."""
    pos = F.array_position(norm_keys, F.lit(name)).cast("int")
    return F.get(values, pos - F.lit(1))


def attribute_columns(norm_keys: Column, values: Column,
                      names: tuple[str, ...] = ATTRIBUTE_COLUMNS) -> list[Column]:
    """The attribute columns of a listing, first pair winning for a repeated key."""
    return [first_value(norm_keys, values, n).alias(n) for n in names]


def attribute_map(norm_keys: Column, values: Column) -> Column:
    """Map of every normalised key to the value of its first pair."""
    distinct = F.array_distinct(norm_keys)
    firsts = F.transform(distinct, lambda k: F.get(values, F.array_position(norm_keys, k).cast("int") - 1))
    return F.map_from_arrays(distinct, firsts)
