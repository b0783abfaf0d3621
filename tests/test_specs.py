"""Specification lists: the Spark reader against Python's literal parser, plus edge cases."""

from __future__ import annotations

import ast

import pytest
from hunian.functions.specs import spec_pairs, spec_problem
from hunian.plans import crawl
from hunian.sources.tables import read_table


def literal_pairs(text):
    """Brute force: the pairs Python reads from the literal, or None when it is not a list of pairs."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list):
        return None
    pairs = []
    for item in value:
        if not (isinstance(item, (list, tuple)) and len(item) == 2 and all(isinstance(x, str) for x in item)):
            return None
        pairs.append((item[0], item[1]))
    return pairs


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_pairs_match_python_literals(spark, request, which):
    data_dir = request.getfixturevalue(which)
    texts = read_table(spark, data_dir, "raw_listings").select("spesifikasi").distinct()
    got = texts.select("spesifikasi", spec_pairs("spesifikasi").alias("p")).collect()
    assert len(got) > 100
    for row in got:
        want = literal_pairs(row["spesifikasi"])
        have = None if row["p"] is None else [(p["k"], p["v"]) for p in row["p"]]
        assert have == want, row["spesifikasi"]


# Made-up specification texts for the test, including deliberately broken ones.
CASES = [
    ("[('Luas Tanah', '90 m²'), ('Kamar Tidur', '3')]", [("Luas Tanah", "90 m²"), ("Kamar Tidur", "3")]),
    ("[['ID Iklan', 'hos1'], ['Konsep dan Gaya Rumah', \"Rumah 'Joglo'\"]]",
     [("ID Iklan", "hos1"), ("Konsep dan Gaya Rumah", "Rumah 'Joglo'")]),
    ("[('Material', 'Bata, (merah) [x]'), ('Hadap', ' Timur ')]",
     [("Material", "Bata, (merah) [x]"), ("Hadap", " Timur ")]),
    ("[]", []),
    ("[('Kamar Tidur', '3'), ('Luas", None),
    ("spesifikasi", None),
    ("Rumah bagus", None),
    ("['a', 'b']", None),
    ("[('a', 'b', 'c')]", None),
    ("[('a', 'b']", None),
]


def test_handwritten_lists(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "s string")
    got = [r["p"] for r in df.select(spec_pairs("s").alias("p")).collect()]
    for (text, want), have in zip(CASES, got):
        have = None if have is None else [(p["k"], p["v"]) for p in have]
        assert have == want, text


def test_problem_reasons(spark):
    df = spark.createDataFrame([(None,), ("[]",), (" [ ] ",), ("[('a', 'b'",), ("[('a', 'b')]",)], "s string")
    assert [r[0] for r in df.select(spec_problem("s")).collect()] == ["null", "empty", None, "unreadable", None]


def test_widen_first_key_wins_and_unknown_keys_ignored(spark):
    # Made-up crawl lines for the test.
    rows = [("b1", 1, "Rp 1 Miliar", "A, Tangerang", None,
             "[('Kamar Tidur', '3'), ('Kamar Tidur', '4'), ('Nomor Lantai', '7'), ('ID Iklan', 'hos9')]"),
            ("b1", 2, "harga", "alamat", "fasilitas", "spesifikasi"),
            ("b1", 3, "Rp 2 Miliar", "B, Tangerang", None, "[]"),
            ("b1", 4, "Rp 3 Miliar", "C, Tangerang", None, None)]
    raw = spark.createDataFrame(rows, "batch_id string, line_no long, harga string, alamat string, "
                                      "fasilitas string, spesifikasi string")
    out = {r["line_no"]: r for r in crawl.widen_listings(raw).collect()}
    assert sorted(out) == [1, 3, 4]
    assert out[1]["kamar_tidur"] == "3" and out[1]["id_iklan"] == "hos9" and out[1]["hook"] is None
    assert "nomor_lantai" not in crawl.widen_listings(raw).columns
    assert out[3]["kamar_tidur"] is None and out[4]["harga"] == "Rp 3 Miliar"
    attrs = {r["line_no"]: r for r in crawl.spec_attribute_map(raw).collect()}
    assert attrs[1]["attrs"] == {"kamar_tidur": "3", "nomor_lantai": "7", "id_iklan": "hos9"}
    assert attrs[1]["n_pairs"] == 4 and attrs[3]["attrs"] == {} and attrs[3]["n_pairs"] == 0
    assert attrs[4]["attrs"] is None and attrs[4]["n_pairs"] is None


def test_pairs_long_positions(spark):
    raw = spark.createDataFrame([("b", 1, "[('A b', 'x'), ('A b', 'y')]")], "batch_id string, line_no long, "
                                                                             "spesifikasi string")
    got = [tuple(r) for r in crawl.spec_pairs_long(raw).orderBy("pos").collect()]
    assert got == [("b", 1, 0, "A b", "x"), ("b", 1, 1, "A b", "y")]
