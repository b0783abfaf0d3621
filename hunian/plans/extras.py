"""Landing crawl lines together with specification keys that have no column of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.config import ATTRIBUTE_COLUMNS, BASE_COLUMNS, LISTING_COLUMNS
from hunian.functions.specs import attribute_columns, attribute_map
from hunian.operators.reshape import drop_repeated_headers, with_pairs


def latest_delivered_lines(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of each file's last delivery that has any line to land, with its ``batch_id``; repeated lines count once."""
    usable = drop_repeated_headers(lines).dropDuplicates(["delivery_id", "line_no"])
    filled = deliveries.join(usable.select("delivery_id").distinct(), "delivery_id", "left_semi")
    last = filled.groupBy("batch_id").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("_last"))
    return usable.join(last.select("batch_id", F.col("_last.delivery_id").alias("delivery_id")), "delivery_id")


def widen_with_extras(lines: DataFrame) -> DataFrame:
    """Widened lines with ``extra``: every other key and its first value, exactly as written, in one VARIANT column.

    ``extra`` is an empty object for a line without other keys, and NULL for an unreadable list.
    """
    keep = ["batch_id", "line_no", *BASE_COLUMNS]
    paired = with_pairs(drop_repeated_headers(lines))
    others = F.map_filter(attribute_map(F.col("_keys"), F.col("_vals")), lambda key, _: ~key.isin(*ATTRIBUTE_COLUMNS))
    wide = paired.select(*keep, *attribute_columns(F.col("_keys"), F.col("_vals"), ATTRIBUTE_COLUMNS),
                         F.parse_json(F.to_json(others)).alias("extra"))
    return wide.select("batch_id", "line_no", *LISTING_COLUMNS, "extra")


def extra_specs(landed: DataFrame) -> DataFrame:
    """Each extra key's values, what they look like, and how many landed lines have them."""
    each = landed.select("extra").lateralJoin(landed.sparkSession.tvf.variant_explode(F.col("extra").outer()))
    rows = each.select(F.col("key").alias("spec_key"), F.variant_get("value", "$", "string").alias("value"))
    bare = F.trim("value")
    kind = F.when(bare.rlike("^[0-9]+$"), "integer").when(bare.rlike("^[0-9]+,[0-9]+$"), "decimal").otherwise("text")
    return rows.groupBy("spec_key", "value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "spec_key", "value", kind.alias("value_type"), "n_rows")
