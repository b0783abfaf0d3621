"""The kinds of houses where a price model errs most, against an exhaustive search."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import pytest

from hunian.plans import jobs, weak_spots
from hunian.sources.tables import predictions


def exhaustive(rows: pd.DataFrame, least_share: float = 0.01) -> list[tuple]:
    """Every group of every combination of attributes, best ten per dataset."""
    found = []
    names = list(weak_spots.ATTRIBUTES)
    for dataset, of in rows.groupby("dataset"):
        groups = []
        for size in range(1, len(names) + 1):
            for chosen in combinations(names, size):
                for key, group in of.dropna(subset=list(chosen)).groupby(list(chosen)):
                    if len(group) >= least_share * len(of):
                        value = dict(zip(chosen, key))
                        order = [(a in value, value.get(a, 0)) for a in names]
                        groups.append((-round(group["error"].mean(), 6), size, order, len(group)))
        for rank, (mape, _, order, n) in enumerate(sorted(groups)[:10], 1):
            found.append((dataset, rank, *(v if named else None for named, v in order), n, pytest.approx(-mape, abs=2e-6)))
    return found


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_worst_groups_match_exhaustive_search(spark, request, tables):
    folder = request.getfixturevalue(tables)
    kinds = weak_spots.house_kinds(jobs.land_batch(spark, folder))
    rows = weak_spots.relative_errors(predictions(spark, folder)).join(kinds, "id_iklan", "left")
    expected = exhaustive(rows.toPandas())
    assert expected
    assert [tuple(r) for r in jobs.model_weak_spots(spark, folder).orderBy("dataset", "rank").collect()] == expected


def test_small_groups_ties_and_nulls(spark):
    """Made-up errors: one house in 200 is far off, but alone of its kind; the rest tie."""
    schema = "dataset string, kecamatan string, furnishing string, daya double, lb_from long, lt_from long, error double"
    rows = [("a", "Utara", None, None, 50, None, 0.5)] * 199 + [("a", "Selatan", None, None, None, None, 9.0)]
    table = spark.createDataFrame(rows, schema)
    found = [tuple(r) for r in weak_spots.worst_groups(table).orderBy("rank").collect()]
    assert found == [
        ("a", 1, None, None, None, 50, None, 199, 0.5),
        ("a", 2, "Utara", None, None, None, None, 199, 0.5),
        ("a", 3, "Utara", None, None, 50, None, 199, 0.5),
    ]
    assert weak_spots.worst_groups(table.limit(0)).count() == 0
