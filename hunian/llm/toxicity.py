"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary documents.

The models spell words: each letter is predicted from up to eight before it, so the
forms of an insult support each other by the letters they share.  Every word counts;
none is left out for being rare.  Contexts too rare to
tell the classes apart fall back on shorter ones, and at last on letter pairs counted
in the whole corpus, which both models share and which therefore say nothing.

Counts are of documents holding a word, so repeated lines weigh no more than one.
Most words of a toxic text are ordinary; its likelihood therefore mixes both models.
A text's score compares the two log-likelihoods per word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.llm.texts import fold, rows, stored

_WORD = re.compile(r"[^\W\d_]+")
_BASE = 0x9E3779B97F4A7C15
#: Different words from which on a task forgets some; most are rare, so forgetting them costs little.
_MEMO = 150_000
#: Words whose runs of letters are held at once.
_SPELT = 20_000
_TOGETHER = 128


def tokens(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the labelled documents of each class that the class models are fitted on; ``letters``
    is the longest run of letters counted, ``discount`` what each count gives up to shorter contexts, ``prior``
    how many more counts these weigh, and ``ordinary`` the share of ordinary words expected in a toxic text."""

    sample: int = 5_000
    letters: int = 9
    discount: float = 0.75
    prior: float = 100.0
    ordinary: float = 0.97
    threshold: float = 0.3


def letter_runs(words: list[str], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 1: (length, the letters that end a run, hashes of the runs by their last letter).

    Letters are numbered through all words.  Words are spelt with a space at both ends, and no run leaves its word.
    """
    letters = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    sizes = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    mixed = letters * np.uint64(_BASE)
    mixed ^= mixed >> np.uint64(29)
    hashes, power = mixed.copy(), 1
    yield 1, np.arange(len(letters)), mixed.view(np.int64)
    for length in range(2, min(longest, len(mixed)) + 1):
        power = power * _BASE % 2**64
        hashes[length - 1:] += mixed[: len(mixed) - length + 1] * np.uint64(power)
        yield length, np.flatnonzero(place >= length - 1), hashes.view(np.int64)


@dataclass(frozen=True)
class Runs:
    """Sorted hashes, and a row of numbers for each."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The rows of ``keys``; zeros where a key is unknown."""
        order, at = np.argsort(keys), np.empty(len(keys), np.int64)
        at[order] = np.searchsorted(self.keys, keys[order])  # neighbouring keys are found faster
        at = np.minimum(at, len(self.keys) - 1)
        return np.where((self.keys[at] == keys)[:, None], self.values[at], 0)


@dataclass(frozen=True)
class ToxicityModel:
    """``shared`` gives the corpus's share of each letter after the one before.  ``runs`` gives, for each run of a length, the
    documents of each class (ordinary, toxic) holding it, and their sums and numbers of kinds over the runs one letter longer."""

    settings: Settings
    shared: Runs | None = None
    runs: dict[int, Runs] = field(default_factory=dict)
    slope: float = 0.0
    offset: float = -2.0
    memo: dict[str, float] = field(default_factory=dict, compare=False)
    repeated: set[str] = field(default_factory=set, compare=False)

    @property
    def threshold(self) -> float:
        return self.settings.threshold

    def word_ratios(self, words: list[str]) -> np.ndarray:
        """Logarithm of each word's likelihood in a toxic text over that in an ordinary one."""
        if not words or self.shared is None:
            return np.zeros(len(words))
        s = self.settings
        starts = np.cumsum([0] + [len(w) + 2 for w in words])
        chance = np.ones((2, starts[-1]))
        for length, last, run in letter_runs(words, s.letters):
            if length == 2:
                chance[:, last] = np.maximum(self.shared.find(run[last])[:, 0], 1e-9)
                at, found = last, self.runs[2].find(run[last])
            elif length in self.runs:
                # The run before a letter is its context.  If neither class holds it, they hold no longer one either, so the letter is settled.
                held = found[:, 2:4].any(axis=1)
                at, context = at[held] + 1, found[held, 2:]
                found = self.runs[length].find(run[at])
                for c in range(2):
                    own = np.maximum(found[:, c] - s.discount, 0)
                    chance[c, at] = (own + (s.discount * context[:, 2 + c] + s.prior) * chance[c, at]) / (context[:, c] + s.prior)
        ratio = np.add.reduceat(np.log(chance[1] / chance[0]), starts[:-1])
        ordinary = self.settings.ordinary
        return np.log(ordinary + (1 - ordinary) * np.exp(np.clip(ratio, -50, 50)))

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood per word of each text, as a signed square root; 0 for texts without words."""
        result = np.zeros(len(texts))
        for start in range(0, len(texts), _TOGETHER):
            found = [tokens(t) for t in texts[start:start + _TOGETHER]]
            words = set().union(*found)
            known = words & self.memo.keys()
            self.repeated.update(known)
            if len(self.memo) > _MEMO:
                # Words that came again stay, or only those of these texts if the others leave too little room.
                kept = {w: self.memo[w] for w in (self.repeated if len(self.repeated) < 0.7 * _MEMO else known)}
                self.memo.clear()
                self.memo.update(kept)
                self.repeated.clear()
            new = list(words - known)
            self.memo.update(zip(new, self.word_ratios(new).tolist()))
            for i, text in enumerate(found, start):
                if text:
                    result[i] = sum(map(self.memo.__getitem__, text)) / len(text)
        return np.sign(result) * np.sqrt(np.abs(result))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -30, 30)))


def run_counts(seen: tuple[Counter, Counter], shortest: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Sums over words by run of letters, from how many (ordinary, toxic) documents hold each word; a run may come in several batches."""
    every = list(seen[0].keys() | seen[1].keys())
    for start in range(0, len(every), _SPELT):
        words = every[start:start + _SPELT]
        counts = [np.array([c[w] for w in words], np.int64) for c in seen]
        counts = [np.repeat(c, [len(w) + 2 for w in words]) for c in counts]
        for length, last, run in letter_runs(words, longest):
            if length >= shortest:
                found = pd.DataFrame({"run": run[last], "context": before[last - 1], "ordinary": counts[0][last], "toxic": counts[1][last]})
                found = found.groupby(["run", "context"], as_index=False, sort=False).sum()
                found.insert(0, "length", np.int32(length))
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)
            before = run.copy()


def _count_runs(docs: DataFrame, shortest: int, longest: int) -> DataFrame:
    """(length, run, context, ordinary, toxic): documents of each class whose words hold each run of letters, once per word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for toxic, text in rows(batches, "toxic", "text"):
            seen[toxic].update(set(tokens(text)))
            if len(seen[0]) + len(seen[1]) > _MEMO:
                yield from run_counts(seen, shortest, longest)
                seen = Counter(), Counter()
        if seen[0] or seen[1]:
            yield from run_counts(seen, shortest, longest)

    return (
        docs.select("toxic", "text")
        .mapInArrow(count, "length int, run long, context long, ordinary long, toxic long")
        .groupBy("length", "run", "context")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    )


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in the smallest type that holds them, since every worker keeps the whole model."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _tables(counts: pd.DataFrame) -> tuple[Runs, Runs]:
    """The counts of one length by run, and their sums and numbers of kinds by context."""
    counts = counts.sort_values("run")
    both = ["ordinary", "toxic"]
    kinds = counts[both].gt(0).rename(columns="{}_kinds".format)
    sums = pd.concat([counts[["context", *both]], kinds], axis=1).groupby("context").sum()
    return (
        Runs(counts["run"].to_numpy(), _narrow(counts[both].to_numpy(np.int64))),
        Runs(sums.index.to_numpy(), _narrow(sums.to_numpy(np.int64))),
    )


def _tables_by_length(counts: pa.Table) -> dict[int, Runs]:
    """The ``runs`` of a model; empty unless both classes have runs.  Only one length is copied at a time."""
    if not all(pc.max(counts[c]).as_py() for c in ("ordinary", "toxic")):
        return {}
    found, longer = {}, None
    for n in sorted(counts["length"].unique().to_pylist(), reverse=True):
        runs, contexts = _tables(counts.filter(pc.equal(counts["length"], n)).drop_columns("length").to_pandas())
        sums = longer.find(runs.keys) if longer else np.zeros((len(runs.keys), 4), np.uint8)
        found[n], longer = Runs(runs.keys, np.hstack([runs.values, sums])), contexts
    found[n - 1] = Runs(longer.keys, np.pad(longer.values, ((0, 0), (2, 0))))
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(doc_id, text, toxic) of at most ``per_class`` documents of each class, the same in every run."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = known.where("toxic = 1").orderBy(*order).limit(per_class).union(known.where("toxic = 0").orderBy(*order).limit(per_class))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> ToxicityModel:
    """Fit the models on labelled documents; a quarter of them, by id, fits the curve from evidence to score.

    Labels other than 0 and 1, null ids and labels without a document are ignored; a document labelled
    twice counts as toxic if any label says so.  Without both classes every score is the share of toxic labels.
    """
    sample = stored(labelled_sample(docs, labels, settings.sample))
    tuning = F.crc32(F.concat(F.lit("tune"), F.col("doc_id").cast("string"))) % 4 == 0
    tables = _tables_by_length(_count_runs(sample.where(~tuning), 3, settings.letters).toArrow())
    if not tables:
        seen = [r.toxic for r in sample.select("toxic").collect()]
        share = np.clip(np.mean(seen), 0.001, 0.999) if seen else 0.001
        return ToxicityModel(settings, offset=float(np.log(share / (1 - share))))

    pairs = stored(_count_runs(docs.select("text", F.lit(0).alias("toxic")), 2, 2))
    pairs = pairs.join(pairs.groupBy("context").agg(F.sum("ordinary").alias("total")), "context")
    # Pairs outside the sample have no longer runs in it, so their shares never matter.
    pairs = pairs.join(_count_runs(sample, 2, 2).select("run"), "run", "left_semi")
    shares = pairs.select("run", (F.col("ordinary") / F.col("total")).alias("share")).orderBy("run").toArrow().to_pandas()
    draft = ToxicityModel(settings, Runs(shares["run"].to_numpy(), shares[["share"]].to_numpy()), tables)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"x": draft.evidence(batch.column("text").to_pylist()), "toxic": batch.column("toxic")})

    seen = sample.where(tuning).select("text", "toxic").mapInArrow(measure, "x double, toxic int").collect()
    slope, offset = _logistic(np.array([r.x for r in seen]), np.array([r.toxic for r in seen], float), labels_share(labels))
    return ToxicityModel(settings, draft.shared, draft.runs, slope, offset)


def labels_share(labels: DataFrame) -> float:
    """Share of toxic documents among all labels, which the sample of equal classes does not show."""
    return labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0] or 0.0


def _logistic(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve, each class weighted to its share; slightly drawn to no slope."""
    if not len(x):
        return 1.0, -2.0
    toxic = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    share = np.clip(share, 1e-3, 1 - 1e-3)
    weight = np.where(y == 1, share / toxic, (1 - share) / (1 - toxic))
    unit = 0.3 * x.std() or 1.0
    features, w = np.c_[x / unit, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (weight * (p - y)) + 1e-2 * w
        w = w - np.linalg.solve((features * (weight * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2), gradient)
    return float(w[0] / unit), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each whole text; a null or empty text scores as one without evidence.

    An existing column of that name is replaced.
    """
    score = F.pandas_udf(lambda texts: pd.Series(model.score(texts.tolist()), dtype="float64"), "double")
    return docs.withColumn("toxicity", score("text"))


def training_labels(labels: DataFrame, parts: int = 4, held_out: int = 2) -> DataFrame:
    """Labels of the documents whose fold is not the held-out one."""
    return labels.where(fold(F.col("doc_id"), parts) != held_out)
