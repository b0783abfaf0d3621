"""Corpus operators against brute-force versions on small made-up rows, odd rows included."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from hunian.llm import language, mixing, neighbours, packing, passages, quality, simhash, token_counts, toxicity, urls

DOCS = "doc_id long, text string, source string, lang string, _slice int, n_words string"


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Invented texts: unrelated ones, exact and near copies, shared passages, and odd ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 6))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared, long = text(40), text(3000)
    texts: list[str | None] = [text(draw.randint(5, 200)) for _ in range(30)]
    texts += [texts[3], texts[3], texts[4].upper(), texts[5] + " end", "head " + shared + " tail", text(9) + "\n" + shared, shared[:90]]
    return texts + [long, long, None, "", " \t\n", "one", "one two", "!!! ...", "x" * 5000, "    a"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", "xx", i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    prints = []
    for t in texts:
        w = (t or "").encode().lower().split()
        shingles = [b" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.near_duplicates(empty).count() == 0


def test_long_chains_of_links_join(spark):
    from hunian.llm.components import connected_components

    order = random.Random(2).sample(range(60), 60)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {**{i: 0 for i in range(1, 60)}, 101: 100}


def test_repeated_passages_match_all_windows(docs, texts, empty):
    first: dict = {}
    split = [(t or "").encode().split() for t in texts]
    for i, w in enumerate(split):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    got = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(split):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        left = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text == (left if gone else texts[i])
    assert sum(r.n_removed for r in got.values()) > 3000
    assert passages.remove_repeats(empty).count() == 0


def test_common_phrase_spreads_over_marks(spark):
    """Made-up texts that share a phrase in different contexts; every tenth also repeats the text before it."""
    texts = [" ".join([*(f"a{i}x{k}" for k in range(12)), "as we all know", *(f"b{i}x{k}" for k in range(12))]) for i in range(600)]
    texts = [t + " " + texts[i - 1] if i % 10 == 9 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    dealt = passages.dealt_stretches(docs, crowd=100).where("part is not null")
    assert dealt.groupBy("mark").count().agg(F.max("count")).first()[0] <= 10
    found = {(r.doc_id, k) for r in passages.repeated_windows(docs, crowd=100).collect() for k in range(r.start, r.start + r.n)}
    assert found == {(i, k) for i in range(9, 600, 10) for k in range(28, 44)}


def test_shard_with_more_words_than_letters():
    """Made-up stretches of a hundred marks with 1.2 million different words; the last two share 13."""
    rows = [(i // 2, i, 0, 5988, b" ".join(b"%x" % (i * 6000 + k) for k in range(6000))) for i in range(200)]
    shared = b" ".join(b"s%d" % k for k in range(13))
    rows += [(500, 500, 7, 2, b"one " + shared), (500, 501, 3, 2, shared + b" two")]
    table = pa.table(dict(zip(("mark", "doc_id", "start", "n", "part"), map(list, zip(*rows)))))
    assert passages.locate(table, 13).to_pylist() == [{"doc_id": 501, "start": 3, "n": 1}]


def test_mix_meets_targets_and_limits(docs, texts, empty):
    got = mixing.mix_sources(docs, block=4).collect()
    assert {r.doc_id: r.size for r in got} == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert all(r.taken <= 3 * r.size for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= 20, (source, taken[source], wanted)
    assert sorted(got) == sorted(mixing.mix_sources(docs, block=4).collect())
    copies = mixing.mixed_documents(docs, block=4)
    assert copies.columns == docs.columns
    assert copies.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.mix_sources(empty).count() == 0


def test_targets_share_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a and null are full at three times their size; b and c share the rest 2 to 1.
    assert got == pytest.approx({"a": 30, None: 270, "b": 1300 * 2 / 3, "c": 1300 / 3})


def test_packing_round_trip(docs, texts, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, capacity=100).collect()
    for i, t in enumerate(texts):
        ids = np.array([*reference.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) == len(ids) and all(p.length == 100 for p in own[1:])
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
    end: Counter = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end[p.sequence_id]
        end[p.sequence_id] += p.length
    assert max(end.values()) <= 100 and len(end) <= sum(end.values()) / 100 * 1.05 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_plan_is_best_fit():
    """Against placing one piece after the other, on invented counts with many pieces of a length."""
    draw = random.Random(7)
    cases = [{1048: 10, 400: 20}] + [{draw.randint(1, 2048): draw.randint(1, 40) for _ in range(12)} for _ in range(100)]
    for counts in cases:
        rooms: list[int] = []
        for length in sorted(Counter(counts).elements(), reverse=True):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append(min(fits, default=2048) - length)
        taken: dict = {}
        for length, _, n, first, offset in packing.plan(counts):
            for sequence in range(first, first + n):
                taken.setdefault(sequence, []).append((offset, length))
        for found in taken.values():
            found.sort()
            assert [o for o, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
        assert sorted(2048 - sum(n for _, n in found) for found in taken.values()) == sorted(rooms)
        assert Counter(n for found in taken.values() for _, n in found) == counts


def test_toxicity_on_held_out_documents(spark, empty):
    """Made-up insults among made-up words; the labels follow from them."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefg", k=5)) for _ in range(200)]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        text = draw.choices(words, k=60)
        for at in draw.sample(range(60), 3 * toxic):
            text[at] = draw.choice(["vilewort", "grimsnarl", "mudhead"])
        rows.append((i, " ".join(text), int(toxic)))
    rows += [(1000, None, 1), (1001, "", 0), (1002, "...", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    model = toxicity.fit_toxicity(table, toxicity.training_labels(labels))
    scored = toxicity.score_toxicity(table, model).collect()
    held = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and r.doc_id < 1000]
    assert len(held) > 100 and all((r.toxicity >= 0.3) == (r.toxic == 1) for r in held)
    assert all(0 <= r.toxicity < 0.3 for r in scored if r.doc_id >= 1000)
    none = toxicity.fit_toxicity(empty, labels.limit(0))
    assert toxicity.score_toxicity(empty, none).count() == 0


def plain_word_ratio(word, fitted, corpus, settings):
    """Kneser-Ney by dictionaries, letter by letter; ``fitted`` is (text, toxic)."""
    spelt = lambda w: f" {w} "
    holds = [Counter(w for text, toxic in fitted if toxic == c for w in set(toxicity.tokens(text))) for c in (0, 1)]
    everywhere = Counter(w for text in corpus for w in set(toxicity.tokens(text)))
    holding = lambda counts, run: sum(n * sum(spelt(w).startswith(run, i) for i in range(len(w) + 2)) for w, n in counts.items())
    kinds = lambda counts, context: len({spelt(w)[i + len(context)] for w in counts for i in range(len(w) + 2 - len(context)) if spelt(w).startswith(context, i)})
    inner = lambda counts, context: sum(
        n * sum(spelt(w).startswith(context, i) for i in range(len(w) + 2 - len(context))) for w, n in counts.items()
    )

    def chance(c, run):
        if len(run) == 2:
            return holding(everywhere, run) / inner(everywhere, run[0])
        context, lower = run[:-1], chance(c, run[1:])
        own = max(holding(holds[c], run) - settings.discount, 0)
        rest = settings.discount * kinds(holds[c], context) + settings.prior
        return (own + rest * lower) / (inner(holds[c], context) + settings.prior)

    ratio = 1.0
    for end in range(2, len(word) + 3):
        run = spelt(word)[max(0, end - settings.letters):end]
        ratio *= chance(1, run) / chance(0, run)
    return math.log(settings.ordinary + (1 - settings.ordinary) * ratio)


def test_counting_letters_takes_little_memory_for_many_words():
    seen = Counter({f"{chr(97 + i % 26)}{'x' * (i % 7)}{i}": 1 + i % 3 for i in range(200_000)}), Counter(rare=2)
    tracemalloc.start()
    pairs = sum(sum(b.column("ordinary").to_pylist()) for b in toxicity.run_counts(seen, 2, 2))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == sum(n * (len(w) + 1) for w, n in seen[0].items())
    assert peak < 50 << 20


def test_toxicity_counts_take_no_more_room_than_they_need():
    counts = pd.DataFrame({"run": [3, 1, 2], "context": [7, 7, 8], "ordinary": [200, 100, 0], "toxic": [0, 5, 70_000]})
    runs, contexts = toxicity._tables(counts.iloc[:2])
    assert runs.values.tolist() == [[100, 5], [200, 0]] and runs.values.itemsize == 1
    assert contexts.values.tolist() == [[300, 5, 2, 1]] and contexts.values.itemsize == 2
    assert toxicity._tables(counts)[0].values.tolist() == [[100, 5], [0, 70_000], [200, 0]]


def test_toxicity_models_match_plain_counts(spark):
    """Made-up words; one insult occurs in a single document and still counts."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdé", k=draw.randint(1, 7))) for _ in range(25)]
    rows = [(i, " ".join(draw.choices(vocabulary, k=12)), i % 2) for i in range(40)]
    tuning = lambda i: zlib.crc32(f"tune{i}".encode()) % 4 == 0
    rare = next(i for i, _, toxic in rows if toxic and not tuning(i))
    rows[rare] = (rare, rows[rare][1] + " dédacada", 1)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    settings = toxicity.Settings(letters=5, prior=2.0)
    model = toxicity.fit_toxicity(table, table.select("doc_id", "toxic"), settings)
    fitted = [(text, toxic) for i, text, toxic in rows if not tuning(i)]
    known = sorted({w for text, _ in fitted for w in text.split()})
    for word, ratio in zip(known, model.word_ratios(known)):
        assert ratio == pytest.approx(plain_word_ratio(word, fitted, [text for _, text, _ in rows], settings), abs=1e-9)
    assert model.evidence(["zzz dédacada"])[0] > model.evidence(["zzz zzz"])[0] == 0
    assert model.evidence([None, "", "123"]).tolist() == [0, 0, 0]


def test_words_that_come_again_are_spelt_once(monkeypatch):
    """Made-up words: ten in every text, the others in one text each."""
    spelt = Counter()
    monkeypatch.setattr(toxicity, "_MEMO", 1000)
    monkeypatch.setattr(toxicity.ToxicityModel, "word_ratios", lambda model, words: spelt.update(words) or np.array([len(w) / 9 for w in words]))
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    common = [f"common{name(i)}" for i in range(10)]
    texts = [" ".join([*(common if i % 200 < 100 else []), name(10_000 + i), name(20_000 + i)]) for i in range(4000)]
    found = toxicity.ToxicityModel(toxicity.Settings()).evidence(texts)
    assert found == pytest.approx([np.sqrt(np.mean([len(w) / 9 for w in t.split()])) for t in texts])
    assert set(spelt.values()) == {1}


def test_url_rules_and_model(spark):
    addresses = {
        "https://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/1#y": ("example.org", "/en/1", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "http://org": ("org", "", None, None),
        "no scheme/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    for row, (host, path, rule, verdict) in zip(urls.judge_urls(pages, rules).orderBy("page_id").collect(), addresses.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_languages_by_profile(spark, empty):
    """Made-up languages that differ in their letters."""
    draw = random.Random(4)
    kinds = {"aa": "aeiklmn", "bb": "orstuvw", "cc": "aeorstn"}
    text = lambda lang: " ".join("".join(draw.choices(kinds[lang], k=4)) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate([*kinds] * 40)] + [(900, None, "aa"), (901, "12 --", None), (902, "", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.identify_languages(docs, language.fit_profiles(docs.where("doc_id % 2 = 0"))).collect()
    assert all(r.lang_pred == r.lang and 0 < r.lang_score <= 1 for r in got if r.doc_id < 900)
    assert all((r.lang_pred, r.lang_score) == ("und", 0.0) for r in got if r.doc_id >= 900)
    assert language.identify_languages(empty, {}).count() == 0


def test_quality_counts_and_frequent_lines(spark, docs, texts, empty):
    line = "Menu of all pages 12"
    rows = [(i, f"{line}\n" * (i % 2) + " ".join(f"w{i}x{k}" for k in range(12)), "h") for i in range(40)]
    rows += [(50, f"{line}\nshort but its own text with more than half", "other"), (51, f"{line}\n{line} 3 x\nMENU of all  pages 99\nown words", "h")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality.judge_quality(table).collect()}
    assert got[1].n_frequent_words == 5 and got[1].kept and got[0].n_frequent_words == got[50].n_frequent_words == 0
    assert got[51].n_frequent_words == 10 and not got[51].kept
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(table).collect()}
    assert line not in cleaned[1] and line in cleaned[50] and 51 not in cleaned
    for r in quality.judge_quality(docs).collect():
        w = (texts[r.doc_id] or "").encode().split()
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        again = {k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(again))
    assert quality.judge_quality(empty).count() == 0


def test_neighbours_match_all_inner_products(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 8)) * draw.uniform(0.5, 2, (300, 1))
    vectors[50:120] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (420, [0.0] * 8), (440, [1.0, None] * 4), (460, [float("nan")] * 8), (480, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(got) == list(range(0, 300, 20))
    hits = 0
    for q, found in got.items():
        score = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(300), -score.round(12))) if i != q][:10]
        hits += len(set(found) & set(order))
        assert len(found) == 10 and q not in found
    assert hits >= 0.95 * 10 * len(got)
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_equal_score_come_by_id(spark):
    """All vectors but the query's own class have one and the same inner product with it."""
    draw = np.random.default_rng(8)
    vectors = np.c_[np.ones(400), draw.normal(size=(400, 7)) * 0.3]
    vectors[0, 1:] = 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(5)
    found = neighbours.nearest(table, F.col("vec_id") == 0, visits=81).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 1.0) for i in range(1, 21)]


def test_neighbours_are_found_in_crowded_buckets(spark):
    """Made-up vectors around one direction, so that single buckets hold tens of thousands."""
    vectors = np.random.default_rng(6).normal(size=(80_000, 16)) * 0.2 + np.eye(16)[0]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    got = neighbours.nearest(table, F.col("vec_id") % 2000 == 0, tables=1).collect()
    hits = 0
    for q in range(0, len(vectors), 2000):
        best = set(np.argsort(-(vectors @ vectors[q]))[:21].tolist()) - {q}
        hits += len(best & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.95 * 20 * 40


def test_rollup_commits_once(spark, tmp_path):
    kind = "source string, lang string, tokenizer string, tokens long"
    old = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, "en", "v1", 1)], kind)
    new = spark.createDataFrame([("b", "en", "v1", 6)], kind)
    root = str(tmp_path / "rollup")
    assert token_counts.commit(token_counts.inserts(old), root, "one")
    assert not token_counts.commit(token_counts.inserts(old), root, "one")
    assert token_counts.commit(token_counts.revisions(old.where("tokens = 5"), new), root, "two")
    assert token_counts.commit(token_counts.deletes(old.where("source is null")), root, "three")
    assert sorted(map(tuple, token_counts.totals(spark, root).collect())) == [("a", "en", "v1", 1, 7), ("b", "en", "v1", 1, 6)]
