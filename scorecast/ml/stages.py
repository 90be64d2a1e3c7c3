"""Custom pyspark.ml stages whose fit is a distributed aggregate.

Each model is a pure projection over literal fitted statistics, so scoring
stays inside whole-stage code generation.  Fitted state lives in a JSON
string param, which makes every stage savable with the standard
``DefaultParamsWritable`` format and reloadable in a fresh job.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecast.operators.quantiles import exact_quantiles, quantile_table
from scorecast.operators.woe import (MIN_SHARE, category_woe_value, quantile_edges, woe_bins,
                                      woe_categorical, woe_lookup, woe_value)


class _HasState(Params):
    state = Param(Params._dummy(), "state", "fitted statistics as JSON",
                  typeConverter=TypeConverters.toString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state)) if self.isDefined(self.state) else {}


class EnsureColumns(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds each absent required column as an all-null double column."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        missing = [c for c in self.getInputCols() if c not in df.columns]
        return df.withColumns({c: F.lit(None).cast("double") for c in missing}) if missing else df


class MedianImputerModel(Model, HasInputCols, _HasState, DefaultParamsReadable,
                         DefaultParamsWritable):
    """Fills nulls with the fitted median; columns all-null at fit are dropped."""

    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def medians(self) -> dict[str, float | None]:
        return self._state()

    @property
    def kept(self) -> list[str]:
        m = self.medians
        return [c for c in self.getInputCols() if m.get(c) is not None]

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self.medians
        dropped = [c for c in self.getInputCols() if m.get(c) is None and c in df.columns]
        out = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(m[c])))
                              for c in self.kept})
        return out.drop(*dropped)


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each column's exact median (mean of the two middle values)."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        table = quantile_table(exact_quantiles(df, cols, [0.5]))
        state = {c: (table[c][0] if c in table else None) for c in cols}
        return MedianImputerModel(inputCols=cols, state=json.dumps(state))


class PopulationScalerModel(Model, HasInputCols, _HasState, DefaultParamsReadable,
                            DefaultParamsWritable):
    """(x - mean) / population deviation, a zero deviation counting as 1."""

    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._state()
        out = {}
        for c in self.getInputCols():
            mean, std = st[c]
            if mean is None:
                out[c] = F.col(c).cast("double")
                continue
            scale = std if std else 1.0
            out[c] = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(scale))
        return df.withColumns(out)


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns mean and population deviation of each column in one aggregate."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        if not cols:
            return PopulationScalerModel(inputCols=[], state="{}")
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = df.agg(*aggs).collect()[0]
        state = {c: [row[f"m{i}"], row[f"s{i}"]] for i, c in enumerate(cols)}
        return PopulationScalerModel(inputCols=cols, state=json.dumps(state))


class ModeImputerModel(Model, HasInputCols, _HasState, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Fills nulls with the fitted most frequent value."""

    @keyword_only
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def modes(self) -> dict[str, str | None]:
        return self._state()

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self.modes
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(m[c]).cast(df.schema[c].dataType))
                               for c in self.getInputCols() if m.get(c) is not None})


def most_frequent(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows (column_name, value, n): each column's commonest non-null value.

    Ties go to the smallest value in code-point order.  Counting is a hash
    aggregate per (column, value), so a value held by a third of all rows
    is pre-aggregated on the map side.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value")))
        .alias("_best"))
    return best.select("column_name", "_best.value", "_best.n")


class ModeImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each column's most frequent value, ties to the smallest."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        cols = self.getInputCols()
        found = {r["column_name"]: r["value"] for r in most_frequent(df, cols).collect()}
        return ModeImputerModel(inputCols=cols, state=json.dumps({c: found.get(c) for c in cols}))


class WoEEncoderModel(Model, HasInputCols, HasOutputCols, _HasState, DefaultParamsReadable,
                      DefaultParamsWritable):
    """Replaces each value by the WoE of its bin or category (0 for null and unseen ones)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def information_values(self) -> dict[str, float]:
        return {c: v["iv"] for c, v in self._state().items()}

    def bins(self, column: str) -> tuple[list[float], list[float]]:
        """Edges of a numeric column's bins, and the weight of evidence of each bin."""
        fitted = self._state()[column]
        return fitted["edges"], fitted["woe"]

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._state()
        return df.withColumns({
            out: (category_woe_value(F.col(c), st[c]["categories"]) if "categories" in st[c]
                  else woe_value(F.col(c), st[c]["edges"], st[c]["woe"]))
            for c, out in zip(self.getInputCols(), self.getOutputCols())})


class WoEEncoder(Estimator, HasInputCols, HasOutputCols, HasLabelCol, DefaultParamsReadable,
                 DefaultParamsWritable):
    """Fits weight of evidence per column against a label.

    Numbers are cut into equal-frequency bins; each value of a text column is a
    category, and the model holds all of them, so give it columns with few values.
    """

    minShare = Param(Params._dummy(), "minShare", "floor of the class shares",
                     typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, labelCol="label", minShare=MIN_SHARE):
        super().__init__()
        self._setDefault(minShare=MIN_SHARE)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> WoEEncoderModel:
        cols = self.getInputCols()
        outs = self.getOutputCols() if self.isSet(self.outputCols) else cols
        label, share = self.getLabelCol(), self.getOrDefault(self.minShare)
        text = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
        numeric = [c for c in cols if c not in text]
        state = {}
        if numeric:
            edges = quantile_edges(df, numeric)
            rows = woe_bins(df, numeric, label, edges, share).collect()
            woes = woe_lookup(rows, numeric)
            for c in numeric:
                iv = sum((float(r["iv"]) for r in rows if r["feature"] == c), 0.0)
                state[c] = {"edges": edges[c], "woe": woes[c], "iv": iv}
        for c in text:
            rows = woe_categorical(df, c, label, share).collect()
            state[c] = {"categories": {r["value"]: float(r["woe"]) for r in rows},
                        "iv": sum((float(r["iv"]) for r in rows), 0.0)}
        return WoEEncoderModel(inputCols=cols, outputCols=outs, state=json.dumps(state))


def select_by_iv(information_values: dict[str, float] | None, order: list[str],
                 threshold: float = 0.02) -> list[str]:
    """Features whose IV reaches ``threshold``, in ``order``; needs IV data."""
    if not information_values:
        raise ValueError("feature selection by information value needs a fitted IV table")
    return [c for c in order if c in information_values and information_values[c] >= threshold]
