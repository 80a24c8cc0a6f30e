"""Feature encoders as persistable MLlib pipeline stages.

Each encoder is fitted on the training split only.  Fitted statistics are
small (four means, a vocabulary per category, fourteen cut points) and are
kept as JSON params, so encoders and regressor save and load together as one
``PipelineModel``.  Transforms are built-in column expressions.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railcast.operators.stages import materialize

NUMERIC_FEATURES = ("crowding", "status_severity", "app_temperature", "precipitation")
CATEGORICAL_FEATURES = ("station", "line", "time", "day")
GEO_FEATURES = ("latitude", "longitude")
#: Smallest divisor of a z-score, for constant features.
MIN_DIVISOR = 1e-7
QUANTILE_BINS = 8
GEO_SLOTS = 64


def _nominal(col: Column, name: str, size: int) -> Column:
    """Attach nominal-attribute metadata so one-hot width is fixed by the fit."""
    return col.alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": size,
                                                 "name": name}})


# -- statistics as DataFrames ------------------------------------------------

def standardize_stats(df: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Mean, population std and floored divisor per numeric feature."""
    parts = [df.agg(F.avg(f).alias("mean"), F.stddev_pop(f).alias("std"))
             .select(F.lit(f).alias("feature"), "mean", "std") for f in features]
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    return stats.withColumn("divisor", F.greatest(F.coalesce("std", F.lit(0.0)),
                                                  F.lit(MIN_DIVISOR)))


def vocabulary(df: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """Per feature and non-null value: fit-row count and index 1..V.

    Index orders by count descending, then value ascending (numerically for
    numeric features).  Index 0 is kept for unseen and null values.
    """
    parts = []
    for f in features:
        numeric = dict(df.dtypes)[f] in ("int", "bigint", "double", "smallint")
        counts = (df.filter(F.col(f).isNotNull()).groupBy(f).count()
                  .select(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"),
                          F.col("count"), F.col(f).cast("double").alias("_num")))
        order = [F.col("count").desc(), F.col("_num") if numeric else F.col("value")]
        w = Window.partitionBy("feature").orderBy(*order)
        parts.append(counts.withColumn("index", F.row_number().over(w).cast("int"))
                     .drop("_num"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def values_at_ranks(values: DataFrame, ranks: dict[str, list[int]], slices: int = 1000) -> dict[str, list[float]]:
    """For each feature the values at some ranks (from 1) of its rows in ascending order.

    ``values`` holds feature, v and the ``count`` of rows with that value.  Each
    pass counts the rows in even slices of the ranges that still hold a wanted
    rank, and goes on in the slices that hold them, until those have one value
    each.  So no task and no driver sees more than the counts of the slices.
    """
    found: dict[tuple[str, int], float] = {}
    # Each open range has the ranks it holds, counted from its own start.
    ends = values.groupBy("feature").agg(F.min("v").alias("low"), F.max("v").alias("high")).collect()
    ranges = {(r.feature, r.low, r.high): [(rank, rank) for rank in ranks[r.feature]] for r in ends}
    while ranges:
        for (feature, low, high), wanted in ranges.items():
            if low == high:
                found |= {(feature, rank): low for rank, _ in wanted}
        ranges = {bounds: wanted for bounds, wanted in ranges.items() if bounds[1] < bounds[2]}
        if not ranges:
            break
        spans = values.sparkSession.createDataFrame(list(ranges), "feature string, low double, high double")
        # Halves keep the width finite; the highest value has a slice of its own.
        part = F.floor((F.col("v") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2) * slices)
        inside = values.join(F.broadcast(spans), "feature").where(F.col("v").between(F.col("low"), F.col("high")))
        counted = inside.groupBy("feature", "low", "high", part.alias("part")).agg(
            F.sum("count").alias("rows"), F.min("v").alias("first"), F.max("v").alias("last")).collect()
        narrower: dict[tuple[str, float, float], list[tuple[int, int]]] = {}
        for bounds, wanted in ranges.items():
            before = 0
            for r in sorted((r for r in counted if (r.feature, r.low, r.high) == bounds), key=lambda r: r.part):
                held = [(rank, at - before) for rank, at in wanted if before < at <= before + r.rows]
                if held:
                    narrower[r.feature, r.first, r.last] = held
                before += r.rows
        ranges = narrower
    return {feature: [found[feature, rank] for rank in wanted if (feature, rank) in found]
            for feature, wanted in ranks.items()}


def quantile_cuts(df: DataFrame, features=GEO_FEATURES, bins: int = QUANTILE_BINS) -> DataFrame:
    """Distinct cut points k/bins (k = 1..bins-1) over the fit rows' values.

    Cut k is the smallest value v with at least k/bins of the non-null values
    <= v, found from exact counts of each distinct value.
    """
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                               for f in features])).alias("each")
    counts = materialize(df.select(each).where("each.v IS NOT NULL").groupBy("each.feature", "each.v").count())
    totals = {r.feature: r.rows for r in counts.groupBy("feature").agg(F.sum("count").alias("rows")).collect()}
    ranks = {f: sorted({-(-k * n // bins) for k in range(1, bins)}) for f, n in totals.items()}
    cuts = [(f, i, cut) for f, values in values_at_ranks(counts, ranks).items()
            for i, cut in enumerate(sorted(set(values)), start=1)]
    return df.sparkSession.createDataFrame(cuts, "feature string, cut_index int, cut double")


def bin_of(value: Column, cuts: list[float]) -> Column:
    """Number of cuts <= value (a value on a cut goes up)."""
    arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    return F.when(value.isNotNull(), F.size(F.filter(arr, lambda c: c <= value)))


def geo_slot(lat_bin: Column, lon_bin: Column, slots: int = GEO_SLOTS) -> Column:
    """Fixed hash of a bin pair into ``slots`` slots (pairs may share a slot)."""
    digest = F.substring(F.md5(F.concat_ws("_", lat_bin.cast("string"),
                                           lon_bin.cast("string"))), 1, 8)
    return F.pmod(F.conv(digest, 16, 10).cast("long"), F.lit(slots)).cast("int")


# -- pipeline stages ----------------------------------------------------------

class _JsonState(Params):
    state = Param(Params._dummy(), "state", "fitted statistics as JSON",
                  typeConverter=TypeConverters.toString)

    def _state(self):
        return json.loads(self.getOrDefault(self.state))


class StandardizerModel(Model, HasInputCols, _JsonState, DefaultParamsReadable,
                        DefaultParamsWritable):
    fillValue = Param(Params._dummy(), "fillValue", "value for nulls after scaling",
                      typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = self._state()
        fill = self.getOrDefault(self.fillValue) if self.isSet(self.fillValue) else None
        out = df
        for f in self.getInputCols():
            mean, divisor = stats[f]
            z = (F.col(f) - F.lit(mean)) / F.lit(divisor) if mean is not None else F.lit(None)
            if fill is not None:
                z = F.coalesce(z.cast("double"), F.lit(fill))
            out = out.withColumn(f"{f}_z", z.cast("double"))
        return out


class Standardizer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Z-scores with population std; divisor floored at 1e-7."""

    fillValue = Param(Params._dummy(), "fillValue", "value for nulls after scaling",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, fillValue=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> StandardizerModel:
        rows = standardize_stats(df, self.getInputCols()).collect()
        state = {r["feature"]: [r["mean"], r["divisor"]] for r in rows}
        model = StandardizerModel()
        model._set(inputCols=self.getInputCols(), state=json.dumps(state))
        if self.isSet(self.fillValue):
            model._set(fillValue=self.getOrDefault(self.fillValue))
        return model


class VocabularyModel(Model, HasInputCols, _JsonState, DefaultParamsReadable,
                      DefaultParamsWritable):
    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        vocab = self._state()
        out = df
        for f in self.getInputCols():
            entries = vocab[f]
            if entries:
                lookup = F.create_map(*[F.lit(x) for kv in entries for x in (kv[0], kv[1])])
                idx = F.coalesce(F.element_at(lookup, F.col(f).cast("string")), F.lit(0))
            else:
                idx = F.lit(0)
            out = out.withColumn(f"{f}_idx", _nominal(idx.cast("double"), f"{f}_idx",
                                                      len(entries) + 1))
        return out


class VocabularyIndexer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Most-frequent-first vocabulary; index 0 for unseen or null values."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> VocabularyModel:
        rows = vocabulary(df, self.getInputCols()).collect()
        state = {f: [] for f in self.getInputCols()}
        for r in sorted(rows, key=lambda r: (r["feature"], r["index"])):
            state[r["feature"]].append([r["value"], r["index"]])
        model = VocabularyModel()
        model._set(inputCols=self.getInputCols(), state=json.dumps(state))
        return model


class GeoBinsModel(Model, _JsonState, DefaultParamsReadable, DefaultParamsWritable):
    """Latitude and longitude quantile bins and their hashed cross."""

    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        cuts = self._state()
        lat = bin_of(F.col("latitude"), cuts["latitude"])
        lon = bin_of(F.col("longitude"), cuts["longitude"])
        return (df.withColumn("lat_bin", lat).withColumn("lon_bin", lon)
                .withColumn("geo_slot", _nominal(
                    geo_slot(F.col("lat_bin"), F.col("lon_bin")).cast("double"),
                    "geo_slot", GEO_SLOTS)))


class GeoBins(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self):
        super().__init__()

    def _fit(self, df: DataFrame) -> GeoBinsModel:
        rows = quantile_cuts(df).collect()
        state = {f: sorted(r["cut"] for r in rows if r["feature"] == f) for f in GEO_FEATURES}
        model = GeoBinsModel()
        model._set(state=json.dumps(state))
        return model


class LabelColumn(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Copies ``time_diff`` into ``label`` as double when present."""

    def __init__(self):
        super().__init__()

    def _transform(self, df: DataFrame) -> DataFrame:
        if "time_diff" in df.columns:
            return df.withColumn("label", F.col("time_diff").cast("double"))
        return df


def encoder_pipeline() -> Pipeline:
    """Stages that turn example rows into (label, features)."""
    one_hot_in = [f"{c}_idx" for c in CATEGORICAL_FEATURES] + ["geo_slot"]
    one_hot_out = [f"{c}_vec" for c in CATEGORICAL_FEATURES] + ["geo_vec"]
    return Pipeline(stages=[
        LabelColumn(),
        Standardizer(inputCols=list(NUMERIC_FEATURES), fillValue=0.0),
        VocabularyIndexer(inputCols=list(CATEGORICAL_FEATURES)),
        GeoBins(),
        OneHotEncoder(inputCols=one_hot_in, outputCols=one_hot_out, dropLast=False),
        VectorAssembler(inputCols=[f"{c}_z" for c in NUMERIC_FEATURES] + one_hot_out,
                        outputCol="features"),
    ])


def geo_cross_table(fit_rows: DataFrame) -> DataFrame:
    """Per bin pair of the fit rows: its slot and number of rows."""
    binned = GeoBins().fit(fit_rows).transform(fit_rows)
    return (binned.groupBy("lat_bin", "lon_bin").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("slot", geo_slot(F.col("lat_bin"), F.col("lon_bin")))
            .select("lat_bin", "lon_bin", "slot", "rows"))
