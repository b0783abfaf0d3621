"""Price model training, scoring and quality reports.

The regressor is a Spark ML pipeline (least squares on log price) trained
on the feature table of landed houses and applied to newly crawled houses.  Districts enter as a smoothed mean log price learned from training
rows, so unseen districts still score and the feature count does not grow
with the number of districts.  Quality metrics are grouped aggregates over
scored rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hunian.config import FEATURE_COLUMNS
from hunian.operators.medians import add_median
from hunian.sources.snapshot import committed_versions, new_version, publish, read_snapshot


def _valid(scored: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    t, p = F.col(target), F.col(prediction)
    return scored.filter(t.isNotNull() & p.isNotNull() & ~F.isnan(t) & ~F.isnan(p))


def _metrics() -> list:
    err = F.col("prediction") - F.col("target")
    ape = F.when(F.col("target") != 0, F.abs(err) / F.abs(F.col("target")))
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.avg(ape).alias("mape"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("target").alias("_var"),
        F.avg(err).alias("bias"),
        F.sum(F.when(F.col("prediction") < 0, 1).otherwise(0)).cast("long").alias("n_negative"),
    ]


def _r2(df: DataFrame) -> DataFrame:
    """R² = 1 - SSE / SST with SST = n · population variance (a stable, mergeable aggregate).

    NULL below two rows or when every target is equal.
    """
    sst = F.col("_var") * F.col("n")
    return df.withColumn("r2", F.when((F.col("n") >= 2) & (sst > 0), 1 - F.col("_sse") / sst))


def regression_quality(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Error metrics per (dataset, equal-width target bin over both datasets)."""
    rows = _valid(scored)
    bounds = rows.agg(F.min("target").alias("lo"), F.max("target").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("target") - lo) / (hi - lo) * bins).cast("int") + 1, F.lit(bins)))
    binned = rows.withColumn("bin", b.cast("int"))
    sst_rows = binned.groupBy("dataset", "bin").agg(*_metrics())
    out = _r2(sst_rows)
    return out.select(
        "dataset", "bin",
        (lo + (F.col("bin") - 1) * width).cast("double").alias("bin_low"),
        F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width).cast("double").alias("bin_high"),
        "n", "mae", F.col("_mse").alias("mse"), "mape", "r2")


def regression_quality_by_model(scored: DataFrame) -> DataFrame:
    rows = _valid(scored)
    g = _r2(rows.groupBy("model_version", "dataset").agg(*_metrics()))
    return g.select("model_version", "dataset", "n", "mae", F.sqrt("_mse").alias("rmse"), "mape", "r2",
                    "bias", "n_negative")


def quality_by_month(scored: DataFrame) -> DataFrame:
    """Mean price and prediction, bias and errors of scored feature rows per ``month``."""
    rows = _valid(scored.select("month", F.col("price").cast("double").alias("target"), "prediction"))
    means = [F.avg("target").alias("mean_price"), F.avg("prediction").alias("mean_prediction")]
    return _r2(rows.groupBy("month").agg(*_metrics(), *means)).select(
        "month", "n", "mean_price", "mean_prediction", (F.col("mean_prediction") - F.col("mean_price")).alias("bias"),
        "mape", "r2")


NAMED_FEATURES = ("Kecamatan", "kondisi_perabotan")


def feature_drift(ref: DataFrame, curr: DataFrame) -> DataFrame:
    """Rows, share of NULLs and drift of each feature between two feature tables.

    Drift runs from 0 (same distribution) to 1 (nothing in common): the greatest
    distance between the cumulative shares of a number, half the summed
    differences between the shares of names.  Both sets shrink to counts per
    distinct value before anything is ordered.
    """
    def values(df: DataFrame, of_ref: int) -> DataFrame:
        each = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("name"),
                         (F.lit(None) if c in NAMED_FEATURES else F.col(c)).cast("double").alias("number"))
                for c in FEATURE_COLUMNS]
        return df.select(F.explode(F.array(*each)).alias("_v")).select(
            "_v.*", F.lit(of_ref).alias("r"), F.lit(1 - of_ref).alias("c"))

    counts = values(ref, 1).unionByName(values(curr, 0)).groupBy("feature", "name", "number").agg(
        F.sum("r").alias("r"), F.sum("c").alias("c"))
    known = F.col("name").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum("r").alias("n_ref"), F.sum("c").alias("n_curr"),
        F.sum(F.when(known, F.col("r")).otherwise(0)).alias("known_ref"),
        F.sum(F.when(known, F.col("c")).otherwise(0)).alias("known_curr"))
    shares = counts.where(known).join(F.broadcast(totals), "feature").select(
        "feature", "number", F.try_divide("r", "known_ref").alias("r"), F.try_divide("c", "known_curr").alias("c"))
    upto = Window.partitionBy("feature").orderBy("number")
    by_number = shares.where("number is not null").select(
        "feature", F.abs(F.sum("r").over(upto) - F.sum("c").over(upto)).alias("d")).groupBy("feature").agg(F.max("d").alias("drift"))
    by_name = shares.where("number is null").groupBy("feature").agg((F.sum(F.abs(F.col("r") - F.col("c"))) / 2).alias("drift"))
    every = ref.sparkSession.createDataFrame([(c,) for c in FEATURE_COLUMNS], "feature string")
    found = every.join(totals, "feature", "left").join(by_number.unionByName(by_name), "feature", "left")
    n_ref, n_curr = (F.coalesce(c, F.lit(0)) for c in ("n_ref", "n_curr"))
    return found.select(
        "feature", n_ref.alias("n_ref"), n_curr.alias("n_curr"),
        F.try_divide(F.col("n_ref") - F.col("known_ref"), F.col("n_ref")).alias("null_ref"),
        F.try_divide(F.col("n_curr") - F.col("known_curr"), F.col("n_curr")).alias("null_curr"), "drift")


def prediction_error_by_district(scored: DataFrame, districts: DataFrame) -> DataFrame:
    """Model error per (dataset, district); ``districts`` maps each advert to one district."""
    rows = _valid(scored).join(districts, "id_iklan", "left").withColumn(
        "kecamatan", F.coalesce("kecamatan", F.lit("unknown")))
    err = F.abs(F.col("prediction") - F.col("target"))
    ape = F.when(F.col("target") != 0, err / F.abs(F.col("target")))
    errors = rows.groupBy("dataset", "kecamatan").agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"))
    return add_median(errors, rows, ["dataset", "kecamatan"], ape, "median_ape")


def advert_districts(landing: DataFrame, crawled_as_landing: DataFrame) -> DataFrame:
    """District of every advert: its first landed row, else its first crawl line."""
    def first(df: DataFrame, rank: int) -> DataFrame:
        return df.filter(F.col("id_iklan").isNotNull()).select(
            "id_iklan", F.struct(F.lit(rank).alias("r"), F.col("ingest_seq").alias("s")).alias("_o"),
            F.get(F.split("alamat", ","), 0).alias("kecamatan"))

    both = first(landing, 0).unionByName(first(crawled_as_landing, 1))
    best = both.groupBy("id_iklan").agg(F.min_by("kecamatan", "_o").alias("kecamatan"))
    return best


# ---------------------------------------------------------------- model

def _with_district_level(df: DataFrame, levels: DataFrame, prior: float, weight: float = 5.0) -> DataFrame:
    j = df.join(levels.select("Kecamatan", "_sum", "_cnt"), "Kecamatan", "left")
    smoothed = (F.col("_sum") + F.lit(weight * prior)) / (F.col("_cnt") + F.lit(weight))
    return j.withColumn("district_level", F.coalesce(smoothed, F.lit(prior))).drop("_sum", "_cnt")


def _features(df: DataFrame) -> DataFrame:
    logs = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"_f_{c}")
            for c in ("luas_bangunan", "luas_tanah", "daya_listrik")]
    furnished = F.coalesce(F.col("kondisi_perabotan").cast("double"), F.lit(1.0)).alias("_f_kondisi_perabotan")
    return df.select("*", *logs, furnished)


FEATURE_INPUTS = ("_f_luas_bangunan", "_f_luas_tanah", "_f_daya_listrik", "_f_kondisi_perabotan", "district_level")


class PriceModel:
    """A fitted log-price regressor with its district levels, saved under one folder."""

    def __init__(self, pipeline: PipelineModel, levels: DataFrame, prior: float):
        self.pipeline, self.levels, self.prior = pipeline, levels, prior

    def save(self, path: str) -> None:
        """Save under a new folder of its own below ``path``; loading takes the newest complete one."""
        folder = f"{path}/{new_version()}"
        self.pipeline.save(folder + "/pipeline")
        self.levels.withColumn("_prior", F.lit(self.prior)).write.parquet(folder + "/levels")

    @staticmethod
    def _complete(spark: SparkSession, path: str) -> list[str]:
        return committed_versions(spark, path, "levels/_SUCCESS")

    @classmethod
    def is_saved(cls, spark: SparkSession, path: str) -> bool:
        return bool(cls._complete(spark, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        saved = cls._complete(spark, path)
        if not saved:
            raise FileNotFoundError(f"no price model saved under {path}")
        levels = spark.read.parquet(f"{path}/{saved[-1]}/levels")
        first = levels.select("_prior").limit(1).collect()
        return cls(PipelineModel.load(f"{path}/{saved[-1]}/pipeline"), levels.drop("_prior"), first[0][0] if first else 0.0)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Rows with ``prediction``: price in millions, always finite and positive."""
        prepared = _features(_with_district_level(rows, self.levels, self.prior))
        scored = self.pipeline.transform(prepared)
        return scored.select(*rows.columns, F.exp(F.col("prediction")).alias("prediction"))


def fit_price_model(train: DataFrame) -> PriceModel:
    """Fit log price on log areas, log power, furnishing and a smoothed district level.

    Least squares by the normal equations is one aggregation pass over the
    training rows whatever their number.
    """
    rows = train.filter(F.col("price").isNotNull() & (F.col("price") > 0)).withColumn(
        "label", F.log(F.col("price").cast("double")))
    levels = rows.groupBy("Kecamatan").agg(F.sum("label").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    prior = rows.agg(F.avg("label")).collect()[0][0] or 0.0
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURE_INPUTS), outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-6),
    ])
    fitted = pipeline.fit(_features(_with_district_level(rows, levels, prior)))
    return PriceModel(fitted, levels, prior)


SCORED_COLUMNS = ("dataset", *FEATURE_COLUMNS, "prediction")


def score_with(model: PriceModel, **datasets: DataFrame) -> DataFrame:
    """Feature rows of each named dataset with the model's prediction."""
    every = [rows.withColumn("dataset", F.lit(name)) for name, rows in datasets.items()]
    return model.transform(reduce(DataFrame.unionByName, every)).select(*SCORED_COLUMNS)


def score_prices(ref: DataFrame, curr: DataFrame, model_dir: str) -> DataFrame:
    """Fit on ``ref`` feature rows only, save the model, and score ``ref`` and ``curr`` with it."""
    model = fit_price_model(ref)
    model.save(model_dir)
    return score_with(model, ref=ref, curr=curr)


RANGE_SCHEMA = "share double, spread double"


class PriceRanges:
    """A price model with the factor by which prices stray from its predictions, for a given share of houses.

    The factor comes from houses that the model was not fitted on, so a range holds about
    that share of further houses whatever the model's errors look like.
    """

    def __init__(self, model: PriceModel, share: float, spread: float):
        self.model, self.share, self.spread = model, share, spread

    def save(self, path: str) -> None:
        self.model.save(f"{path}/model")
        spark = self.model.levels.sparkSession
        publish(spark.createDataFrame([(self.share, self.spread)], RANGE_SCHEMA), f"{path}/spread", ["share", "spread"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceRanges":
        share, spread = read_snapshot(spark, f"{path}/spread").first()
        return cls(PriceModel.load(spark, f"{path}/model"), share, spread)

    def transform(self, scored: DataFrame) -> DataFrame:
        """Scored rows with ``low`` and ``high`` around their prediction."""
        factor = F.lit(math.exp(self.spread))
        return scored.select("*", (F.col("prediction") / factor).alias("low"), (F.col("prediction") * factor).alias("high"))


def row_part(parts: int, seed: int) -> Column:
    """A part from 0 on for each distinct feature row, as good as random and the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), *FEATURE_COLUMNS), F.lit(parts))


def fit_price_ranges(train: DataFrame, share: float = 0.9) -> PriceRanges:
    """Fit a price model on three quarters of the rows, and measure on the rest how far prices stray from it."""
    aside = row_part(4, seed=1) == 0
    model = fit_price_model(train.where(~aside))
    strays = model.transform(train.where(aside & (F.col("price") > 0))).select(F.abs(F.log(F.col("price") / F.col("prediction"))).alias("_s"))
    n = strays.count()
    # One row more, as the next house is one more of the same kind.
    rank = min(1.0, share * (n + 1) / n) if n else 1.0
    return PriceRanges(model, share, strays.agg(F.percentile_approx("_s", rank, 100_000)).first()[0] or 0.0)


def as_scored(df: DataFrame) -> DataFrame:
    """Scored feature rows in the layout the quality reports read."""
    return df.select("dataset", F.col("price").cast("double").alias("target"), "prediction")
