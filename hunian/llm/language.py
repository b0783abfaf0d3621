"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams in order.  A document gets
the language whose profile its own differs from least, summed over how far each
n-gram is out of place.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile.
PROFILE = 300
UNKNOWN = "und"
_SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)])


def grams(text: str | None) -> np.ndarray:
    """The 1-, 2- and 3-grams of a text's letters in lower case, as numbers; words are set apart by one space."""
    if not text:
        return np.empty(0, np.int64)
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64)
    points[~letter] = _SPACE
    points = np.r_[_SPACE, points[letter | np.r_[True, letter[:-1]]], _SPACE]
    one, two = points[points != _SPACE], (points[:-1] << 21) | points[1:]
    three = (two[:-1] << 21) | points[2:]
    blank = points == _SPACE
    return np.concatenate([one, two[~(blank[:-1] & blank[1:])], three[~(blank[:-2] & blank[1:-1]) & ~(blank[1:-1] & blank[2:])]])


def ranked(text: str | None, size: int = PROFILE) -> np.ndarray:
    """A text's most frequent n-grams in order, ties by n-gram."""
    kinds, n = np.unique(grams(text), return_counts=True)
    return kinds[np.lexsort((kinds, -n))[:size]]


def fit_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Profile of each non-null ``lang``, from the counts over all its documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                for part in np.array_split(np.flatnonzero(langs == lang), 1 + len(batch) // 500):
                    found = [grams(batch.column("text")[int(i)].as_py()) for i in part]
                    kinds, n = np.unique(np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True)
                    yield pa.record_batch({"lang": pa.array([lang] * len(kinds), pa.string()), "gram": kinds, "n": n})

    counts = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = counts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(found, np.int64) for lang, found in profiles.items()}


class Identifier:
    """Compares documents with the profiles; ties go to the first language by name."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.size, self.langs = size, sorted(profiles)
        self.known = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
        self.place = np.full((len(self.langs), len(self.known) + 1), -1, np.int64)
        for i, lang in enumerate(self.langs):
            self.place[i, np.searchsorted(self.known, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language, and how near its profile is: 1 for the same order, 0 if no n-gram is in it."""
        found = ranked(text, self.size)
        if not len(found) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        place = self.place[:, np.where(self.known[at] == found, at, len(self.known))]
        out = np.where(place < 0, self.size, np.minimum(np.abs(place - np.arange(len(found))), self.size)).sum(1)
        best = int(out.argmin())
        return self.langs[best], float(1 - out[best] / (self.size * len(found)))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``; ``und`` and 0 for a null text or one without letters.

    Columns of these names are replaced.
    """
    model = Identifier(profiles)

    def identify(texts):
        found = [model.identify(t) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score"])

    guess = F.pandas_udf(identify, "lang string, score double")
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    return docs.withColumn("_guess", guess("text")).select(*kept, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("lang_score"))
