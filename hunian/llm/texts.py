"""What the text operators share: words, stored intermediates, keyed sampling."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than the space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null.  Splitting bytes separates at exactly the six characters of WORD."""
    return text.encode().split() if text else []


def word_count(text: Column) -> Column:
    """Number of words, in generated code; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, parts: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % parts


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that later steps and retries reread them instead of recomputing."""
    return df.checkpoint()


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Total UTF-8 size of the texts; decides into how many groups the work is split."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def groups_for(size: int, per_group: int) -> int:
    return max(1, math.ceil(size / per_group))


def rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))
