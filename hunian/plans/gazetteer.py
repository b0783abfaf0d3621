"""Finding the place that a hand-typed, often misspelt address means.

Names at most two edits apart have a spelling in common once up to two letters are
deleted from each.  That still holds for their first letters alone, so every name has a
bounded number of such spellings, and only names that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Letters of a name that are indexed.
INDEXED = 16


def plain_name(text: Column) -> Column:
    """Lower case, without outer white space, and with one space for each inner run of it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def spellings(name: Column) -> Column:
    """The start of a name, whole and with one or two letters deleted."""
    def shorter(words: Column) -> Column:
        without = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))), lambda i: F.concat(
            F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))
        return F.array_union(words, F.flatten(F.transform(words, without)))

    found = F.array(F.substring(name, 1, INDEXED))
    for _ in range(MAX_EDITS):
        found = shorter(found)
    return found


def locate_listings(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Each listing's place: the nearest name at most two edits away, then one in the typed city, then the smallest id."""
    typed = listings.select(
        "listing_id", plain_name(F.get(F.split("alamat", ","), 0)).alias("name"), plain_name(F.get(F.split("alamat", ","), 1)).alias("city"))
    known = places.select("place_id", "latitude", "longitude", plain_name(F.col("nama")).alias("place_name"), plain_name(F.col("kota")).alias("place_city"))
    known = known.where("place_name <> ''").groupBy("place_name", "place_city").agg(
        F.min(F.struct("place_id", "latitude", "longitude")).alias("place"))
    # Names recur in many listings and places, so each is spelt and compared once.
    written = typed.select("name").where("name <> ''").distinct()
    index = known.select("place_name").distinct().select("place_name", F.explode(spellings(F.col("place_name"))).alias("spelling"))
    # A name has over a hundred spellings, so even those of a small table are too many to send to every task.
    alike = written.select("name", F.explode(spellings(F.col("name"))).alias("spelling")).join(index.hint("merge"), "spelling")
    edits = F.levenshtein("name", "place_name", MAX_EDITS).alias("edits")
    near = alike.select("name", "place_name").distinct().select("*", edits).where("edits >= 0")
    nearest = near.groupBy("name").agg(F.min("edits").alias("edits")).join(near, ["name", "edits"]).join(known, "place_name")
    elsewhere = ~F.coalesce(F.col("city") == F.col("place_city"), F.lit(False))
    chosen = typed.select("name", "city").distinct().join(nearest, "name").groupBy("name", F.struct("city").alias("_in")).agg(
        F.min(F.struct(elsewhere.alias("elsewhere"), "place", "edits")).alias("_best"))
    located = typed.withColumn("_in", F.struct("city")).join(chosen, ["name", "_in"], "left")
    return located.select("listing_id", "_best.place.place_id", "_best.edits", "_best.place.latitude", "_best.place.longitude")
