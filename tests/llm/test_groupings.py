"""Vector clusters, filter orders and similar documents against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from hunian.llm import jaccard
from hunian.llm.centroids import candidates, cluster_vectors, hilbert_order
from hunian.llm.filter_audit import audit_filters, term_matrix
from hunian.llm.jaccard import similar_documents

WORD = r"[^\x20\x09-\x0D]+"


# ------------------------------------------------------------- clusters

def brute_clusters(rows, clusters, rounds, dimension, scale=256, seed=2):
    points = np.floor(scale * np.array([v for _, v in rows], float)).astype(int).reshape(-1, dimension)
    drawn = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"{seed}:{rows[i][0]}".encode()).hexdigest())
    centroids = points[drawn[:clusters]].copy()
    far = lambda: ((points[:, None] - centroids[None]) ** 2).sum(2)
    for _ in range(rounds):
        own = far().argmin(1)
        for k in set(own):
            centroids[k] = points[own == k].sum(0) // (own == k).sum()
    own, least = far().argmin(1), far().min(1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {i: (own[n], least[n], least[own == own[n]].sum(), least.sum(), digest[own[n]]) for n, (i, _) in enumerate(rows)}


def test_clusters_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 8)) * 3
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * 0.3).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 700)]
    odd = [(900, None), (901, [0.0] * 7), (902, [None] + [0.0] * 7), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, [1e30] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(table, clusters=9, rounds=4, dimension=8).collect()}
    assert got == brute_clusters(rows, 9, 4, 8)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5, -0.5]), (2, [0.5, -0.5]), (3, [-1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(table, dimension=2).collect()}
    assert got == brute_clusters(rows, 40, 5, 2)
    assert cluster_vectors(table.limit(0), dimension=2).count() == 0


def test_boxes_leave_few_centroids_and_never_the_nearest_out():
    draw = np.random.default_rng(2)
    centroids = draw.integers(-900, 900, (30, 4))
    points = centroids[draw.integers(0, 30, 5_000)] + draw.integers(-20, 20, (5_000, 4))
    order = np.lexsort(hilbert_order(np.clip((points + 1024) // 8, 0, 255), 8).T[::-1])
    sizes = []
    for start in range(0, len(points), 50):
        block = points[order[start : start + 50]]
        near = candidates(block.min(0), block.max(0), centroids)
        assert set(((block[:, None] - centroids[None]) ** 2).sum(2).argmin(1)) <= set(near)
        sizes.append(len(near))
    assert np.mean(sizes) < 10


def test_hilbert_neighbours_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.lexsort(hilbert_order(cells, 3).T[::-1])]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


# ------------------------------------------------------------- filter orders

def brute_audit(docs, labels):
    quality, toxic = ({d: row[n] for d, *row in labels} for n in (0, 1))
    seen, rows = set(), []
    for doc_id, text, source in sorted(docs):
        text = text or ""
        words = re.findall(WORD, text)
        failed = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  bool(re.search("[#$%&*|]", text)), text in seen]
        seen.add(text)
        rows.append((source or "", {x for x, f in zip("ABCDE", failed) if f}, quality.get(doc_id) == 1, toxic.get(doc_id) == 1))
    out, shares = {}, {}
    for part, order in itertools.product({r[0] for r in rows}, itertools.permutations("ABCDE")):
        here = left = [r for r in rows if r[0] == part]
        for step, letter in enumerate(order, 1):
            gone, left = [r for r in left if letter in r[1]], [r for r in left if letter not in r[1]]
            shares[part, letter] = shares.get((part, letter), 0) + len(gone)
            out[part, "".join(order), step] = [
                len(left), len(gone), sum(letter in r[1] for r in here) - len(gone), sum(r[1] == {letter} for r in here),
                sum(r[2] for r in gone), sum(r[3] for r in gone)]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_brute_force(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["kata", "Rumah", "é", "#1", f"w{draw.randrange(400)}"][: draw.choice([2, 5, 5])]) for _ in range(draw.choice([0, 5, 199, 200, 400]))) for _ in range(60)]
    texts += ["", None, "   ", "X" * 70_000, "a " * 30_000] + texts[:20] * 3
    docs = [(i, t, draw.choice(["web", "books", None, ""])) for i, t in enumerate(texts)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 90, 2)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, n_words int")
    got = audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert got.count() == 3 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()} == brute_audit(docs, labels)
    assert audit_filters(table.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_term_matrix_holds_every_count(spark):
    texts = {1: "b a b", 2: None, 3: "", 4: "c  b\nA"}
    shards, vocabulary = term_matrix(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3))
    words = {r.code: bytes(r.word).decode() for r in vocabulary.collect()}
    assert sorted(words.values()) == ["A", "a", "b", "c"]
    rows = {}
    for shard in shards.collect():
        for i, doc_id in enumerate(shard.doc_id):
            cells = slice(*shard.starts[i : i + 2])
            rows[doc_id] = dict(zip((words[c] for c in shard.codes[cells]), shard.counts[cells]))
    assert rows == {1: {"b": 2, "a": 1}, 2: {}, 3: {}, 4: {"c": 1, "b": 1, "A": 1}}


def test_tasks_of_a_term_matrix_grow_with_its_shards(spark):
    docs = spark.range(0, 40, 1, 40).selectExpr("id as doc_id", "concat('word ', id % 7) as text")
    shards, vocabulary = term_matrix(docs)
    assert shards.count() == 40 and shards.rdd.getNumPartitions() >= 40
    assert {bytes(r.word) for r in vocabulary.collect()} == {b"word", *(str(i).encode() for i in range(7))}
    assert len({r.code for r in vocabulary.collect()}) == 8


# ------------------------------------------------------------- similar documents

def brute_similar(docs, percent=90):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} if words else set()
    least = {d: d for d in sets}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {d: (len(sets[d]), least[d]) for d in sets}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
    return words


@pytest.fixture
def near_copies():
    """Families of texts with more and more edits, so that many pairs lie close to the threshold."""
    draw = random.Random(4)
    texts = []
    for length in (9, 12, 21, 40, 90, 300, 1_200):
        base = [f"w{draw.randrange(3_000)}" for _ in range(length)]
        texts += [" ".join(edited(draw, base, draw.randrange(1 + length // 30 + 1))) for _ in range(25)]
        texts += [" ".join(base[: length - cut]) for cut in range(0, length // 8 + 1, 1 + length // 60)]
    texts += ["", None, " \n", "one", "One", "one two", "two one", "a b c", "A  b\tc", "a b c a b c", "x " * 5_000]
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_similar_documents_equal_brute_force(spark, near_copies):
    table = spark.createDataFrame([(*d, "x") for d in near_copies], "doc_id long, text string, keys string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table).collect()}
    assert got == brute_similar(near_copies)


def test_large_tiles_are_cut_into_blocks(spark, near_copies, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    table = spark.createDataFrame(near_copies, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table).collect()}
    assert got == brute_similar(near_copies)


def test_similar_documents_with_odd_ids(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (3, "a b c d"), (7, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_documents(table).collect()), key=str)
    assert got == sorted([(None, 2, None), (5, 2, 3), (5, 2, 3), (3, 2, 3), (7, 0, 7)], key=str)
    assert similar_documents(table.limit(0)).count() == 0
