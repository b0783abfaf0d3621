"""Connected components of link tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.llm.texts import stored


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest node of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while len(i):
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        while (new != new[new]).any():
            new = new[new]
        label = new[label]
        split = label[i] != label[j]
        i, j = i[split], j[split]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) but the roots: ``root`` is the smallest node of the component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The number
    of rounds grows with the logarithm of the longest chain, not its length.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    pairs = stored(links.where("a <> b").select(a.alias("node"), b.alias("root")).distinct())
    seen = None
    while True:
        around = pairs.union(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = around.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = around.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        joined = larger.join(least, "node")
        pairs = stored(
            joined.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(joined.select("node", F.col("least").alias("root")))
            .distinct()
        )
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs
        seen = state
