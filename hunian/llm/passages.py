"""Repeated passages, located with automata compiled from the recurring phrases.

A window of ``length`` words repeats an earlier document if the same words also
start in a document with a smaller id.

1. Every window is marked by one of its short phrases, the one with the least
   hash, so equal windows have equal marks and neighbouring windows mostly share
   one.  Marks found in two documents confirm where text may recur.
2. The stretches of text around recurring marks are dealt to shards by mark.
   A shard compiles its recurring windows into an Aho-Corasick automaton and
   streams its stretches through it, which locates every occurrence word by word.
   Marks that very many stretches have are dealt window by window instead, so a
   common phrase spreads over all shards while equal windows still meet.
3. Each document gets the places found in it.

Stretches that repeat within one batch of documents are settled there, so a
passage that most documents share reaches its shard once a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hunian.llm.texts import groups_for, rows, text_bytes, words

LENGTH = 13
PHRASE = 4
#: Bytes of corpus text per shard; a shard's stretches take about as much.
SHARD_BYTES = 2_000_000
#: Stretches with the same mark from about which on they are dealt window by window.
CROWD = 4_000
#: Stretches of a crowded mark expected in the sample of documents that finds it.
SEEN = 20
#: Characters from which on a document is always in that sample, since it can crowd a mark alone.
LONG = 1_000_000
#: Distinct words after which an automaton is closed and the next begins; code points end at about a million.
LETTERS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = "doc_id long, start int, n int"


def _marks(found: list[bytes], length: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows with the same marking phrase: its hash, the first window and the number of windows."""
    one = np.array([xxhash.xxh64_intdigest(w) for w in found], np.uint64)
    count = len(one) - phrase + 1
    many = one[:count].copy()
    for i in range(1, phrase):
        many = many * _STEP + one[i : i + count]
    many ^= many >> np.uint64(29)
    many *= _STEP
    at = sliding_window_view(many, length - phrase + 1).argmin(axis=1) + np.arange(len(one) - length + 1)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return many[at[first]].view(np.int64), first, np.diff(np.r_[first, len(at)])


def _find_marks(docs: DataFrame, length: int, phrase: int) -> DataFrame:
    """(meets, doc_id, start, n, mark) for every run of windows.

    Rows of a mark meet by ``meets``.  Where two smaller ids of the batch have the mark it is known to recur, so the
    row need not meet them: it goes where its document does, and only then is ``mark`` set.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part, out = batch.slice(lo, 1000), []
                for doc, text in zip(part.column("doc_id").to_numpy(), part.column("text")):
                    found = words(text.as_py())
                    if len(found) >= length:
                        mark, start, n = _marks(found, length, phrase)
                        out.append((mark, np.full(len(mark), doc), start.astype(np.int32), n.astype(np.int32)))
                if out:
                    mark, doc, start, n = (np.concatenate(c) for c in zip(*out))
                    order = np.lexsort((doc, mark))
                    same = mark[order][1:] == mark[order][:-1]
                    # How many documents with the same mark come before, counted from the mark's first row.
                    changes = np.r_[0, np.cumsum(same & (doc[order][1:] != doc[order][:-1]))]
                    begins = np.flatnonzero(np.r_[True, ~same])
                    before = changes - np.repeat(changes[begins], np.diff(np.r_[begins, len(order)]))
                    recurs = np.empty(len(order), bool)
                    recurs[order] = before >= 2
                    columns = [np.where(recurs, doc, mark), doc, start, n, pa.array(mark, mask=~recurs)]
                    yield pa.record_batch(columns, names=["meets", "doc_id", "start", "n", "mark"])

    return docs.select("doc_id", "text").mapInArrow(find, f"meets long, {_PLACES}, mark long")


def _crowded(docs: DataFrame, length: int, phrase: int, crowd: int) -> set[int]:
    """Marks that about ``crowd`` stretches or more have, judged from a sample of the documents.

    A wrong guess costs balance only: any mark may be dealt either way, as long as all its stretches are.
    """
    every = max(1, crowd // SEEN)
    sample = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) | (F.length("text") > LONG))
    counts = _find_marks(sample, length, phrase).groupBy(F.coalesce("mark", "meets").alias("mark")).count()
    return {r.mark for r in counts.where(F.col("count") * every >= crowd).select("mark").collect()}


def _stretches(docs: DataFrame, length: int, crowded: set[int]) -> DataFrame:
    """The words of each run of windows in ``spans``; runs already seen in the batch under a smaller id come back settled, without text.

    Of crowded marks every window comes by itself, with a 128-bit hash of its words as text and half of it as mark.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))
            seen: dict[bytes, int] = {}
            out: list[tuple] = []
            for doc, text, spans in rows([batch], "doc_id", "text", "spans"):
                found = words(text)
                for span in spans:
                    start, n = span["start"], span["n"]
                    if span["mark"] not in crowded:
                        part = b" ".join(found[start : start + n + length - 1])
                        out.append((span["mark"], doc, start, n, None if seen.setdefault(part, doc) < doc else part))
                        continue
                    settled = 0
                    for at in range(start, start + n):
                        part = xxhash.xxh3_128_digest(b" ".join(found[at : at + length]))
                        if seen.setdefault(part, doc) < doc:
                            settled += 1
                            continue
                        if settled:
                            out.append((span["mark"], doc, at - settled, settled, None))
                        settled = 0
                        out.append((int.from_bytes(part[:8], "little", signed=True), doc, at, 1, part))
                    if settled:
                        out.append((span["mark"], doc, start + n - settled, settled, None))
            if out:
                kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["mark", "doc_id", "start", "n", "part"])

    return docs.mapInArrow(cut, f"mark long, {_PLACES}, part binary")


def _search(stretches: list[tuple[int, list[tuple], str]], length: int) -> list[tuple]:
    """Runs of windows in spelled stretches (document, places, letters) that a smaller document also has."""
    first: dict[str, int] = {}
    recurs: set[str] = set()
    for doc, _, spelled in stretches:
        for i in range(len(spelled) - length + 1):
            window = spelled[i : i + length]
            known = first.setdefault(window, doc)
            if known != doc:
                recurs.add(window)
                first[window] = min(known, doc)
    places: list[tuple] = []
    if recurs:
        automaton = ahocorasick.Automaton()
        for window in recurs:
            automaton.add_word(window, first[window])
        automaton.make_automaton()
        for doc, found, spelled in stretches:
            at = np.array([end - length + 1 for end, least in automaton.iter(spelled) if least < doc], np.int64)
            if len(at):
                begin = np.flatnonzero(np.r_[True, np.diff(at) > 1])
                runs = list(zip(at[begin].tolist(), np.diff(np.r_[begin, len(at)]).tolist()))
                places += [(doc, start + i, n) for _, start, _ in found for i, n in runs]
    return places


def locate(table: pa.Table, length: int) -> pa.Table:
    """Runs of windows in one shard's stretches whose words also start under a smaller id.

    Equal windows have equal marks.  So where all stretches of a mark are the same, all but the first document
    repeat them whole; only the windows of marks with different stretches go into the automaton.  For it each
    distinct word becomes one letter, so that it steps from word to word.
    """
    by_mark: dict[int, dict[bytes, list[tuple]]] = {}
    places: list[tuple] = []
    for mark, doc, start, n, part in zip(*(table.column(c).to_pylist() for c in ("mark", "doc_id", "start", "n", "part"))):
        if part is None:
            places.append((doc, start, n))
        else:
            by_mark.setdefault(mark, {}).setdefault(part, []).append((doc, start, n))

    letters: dict[bytes, str] = {}
    open_: list[tuple[int, list[tuple], str]] = []
    for parts in by_mark.values():
        for part, found in parts.items():
            least = min(found)[0]
            places += [place for place in found if place[0] > least]
            if len(parts) > 1:
                # Code points from 57344 on leave out the surrogates.
                spelled = "".join([letters.setdefault(w, chr(len(letters) + 57344)) for w in part.split(b" ")])
                open_.append((least, [place for place in found if place[0] == least], spelled))
        if len(letters) > LETTERS:
            places += _search(open_, length)
            letters, open_ = {}, []
    places += _search(open_, length)
    columns = list(zip(*places)) or [(), (), ()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "start", "n"])


def dealt_stretches(docs: DataFrame, length: int = LENGTH, phrase: int = PHRASE, crowd: int = CROWD) -> DataFrame:
    """(shard, mark, doc_id, start, n, part): the stretches of text that may recur; equal windows share a shard and a mark."""
    shards = groups_for(text_bytes(docs), SHARD_BYTES)
    marks = _find_marks(docs, length, phrase)
    of = Window.partitionBy("meets")
    recurring = marks.withColumns({"least": F.min("doc_id").over(of), "most": F.max("doc_id").over(of)}).where("mark is not null or least < most")
    run = F.struct(F.coalesce("mark", "meets").alias("mark"), "start", "n")
    spans = recurring.groupBy("doc_id").agg(F.collect_list(run).alias("spans"))
    stretches = _stretches(docs.join(spans, "doc_id"), length, _crowded(docs, length, phrase, crowd))
    key = F.when(F.col("part").isNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("mark"))
    return stretches.select(F.pmod(key, F.lit(shards)).cast("int").alias("shard"), "*")


def repeated_windows(docs: DataFrame, length: int = LENGTH, phrase: int = PHRASE, crowd: int = CROWD) -> DataFrame:
    """(doc_id, start, n): runs of n windows, from word ``start`` on, that repeat a document with a smaller id.

    ``docs`` has doc_id, never null, and text.
    """
    return dealt_stretches(docs, length, phrase, crowd).groupBy("shard").applyInArrow(lambda table: locate(table, length), _PLACES)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without the words that repeat an earlier document.

    A word goes if any window over it, of ``length`` words, also starts in a document with a smaller doc_id;
    windows are judged on the texts as given.  Adds ``n_words`` and ``n_removed``, replacing columns of these
    names, and joins what is left with single spaces; a text that loses nothing keeps its own spacing.
    Null texts stay null and count no words.  Rows with a null doc_id are neither compared nor changed.  Rows
    with equal ids must be copies; they don't count as repeats of each other.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs = docs.select(*columns)
    known = docs.where("doc_id is not null")
    places = repeated_windows(known, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("_places"))
    joined = known.join(places, "doc_id", "left").select(*columns, "_places")
    unknown = docs.where("doc_id is null").withColumn("_places", F.lit(None).cast(joined.schema["_places"].dataType))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = [], [], []
            for text, places in rows([batch], "text", "_places"):
                found = words(text)
                removed = 0
                if places:
                    covered = np.zeros(len(found), bool)
                    for place in places:
                        covered[place["start"] : place["start"] + place["n"] + length - 1] = True
                    removed = int(covered.sum())
                    text = b" ".join([w for w, c in zip(found, covered.tolist()) if not c]).decode()
                texts.append(text), total.append(len(found)), gone.append(removed)
            out = {c: batch.column(c) for c in columns} | {"text": pa.array(texts, pa.string())}
            yield pa.record_batch(out | {"n_words": pa.array(total, pa.int64()), "n_removed": pa.array(gone, pa.int64())})

    return joined.union(unknown).mapInArrow(remove, docs.schema.add("n_words", "long").add("n_removed", "long"))


def digest(text: str | None) -> str:
    """SHA-256 of a text's words joined by single spaces."""
    return hashlib.sha256(b" ".join(words(text))).hexdigest()
