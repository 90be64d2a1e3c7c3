"""The standard and the weight-of-evidence preprocessing pipelines.

* standard: numeric columns median-imputed then standardized; categorical
  columns mode-imputed then one-hot encoded; one vector, numeric block first.
* weight of evidence: WoE columns median-imputed, binned and replaced by
  their WoE (unscaled), keeping those whose information value reaches the
  threshold; other numeric columns imputed and standardized; categorical
  columns as above.  Blocks in that order.

Both are returned as fitted ``PipelineModel`` objects, savable and reloadable.
Fitting persists its input once (memory, spilling to disk) because every
stage reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from scorecast.ml.stages import (EnsureColumns, MedianImputer, ModeImputer, PopulationScaler,
                                 WoEEncoder, select_by_iv)
from scorecast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def _categorical_stages(df: DataFrame, categorical: Sequence[str]):
    cats = list(categorical)
    if not cats:
        return df, [], []
    mode = ModeImputer(inputCols=cats).fit(df)
    df = mode.transform(df)
    idx_cols = [f"{c}__idx" for c in cats]
    vec_cols = [f"{c}__vec" for c in cats]
    indexer = StringIndexer(inputCols=cats, outputCols=idx_cols, stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(df)
    df = indexer.transform(df)
    encoder = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True).fit(df)
    return encoder.transform(df), [mode, indexer, encoder], vec_cols


def _inputs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns that a fit reads, of those that exist."""
    return df.select(*[c for c in dict.fromkeys(columns) if c in df.columns])


def fit_standard_preprocessor(df: DataFrame, numeric: Sequence[str] = tuple(NUMERIC_FEATURES),
                              categorical: Sequence[str] = tuple(CATEGORICAL_FEATURES),
                              output: str = "features", add_missing: bool = True) -> PipelineModel:
    """Fit the standard preprocessing; a numeric column all-null at fit is dropped."""
    numeric, categorical = list(numeric), list(categorical)
    stages = []
    cached = _inputs(df, numeric + categorical).persist(StorageLevel.MEMORY_AND_DISK)
    data = cached
    try:
        if add_missing:
            ensure = EnsureColumns(inputCols=numeric + categorical)
            stages.append(ensure)
            data = ensure.transform(data)
        imputer = MedianImputer(inputCols=numeric).fit(data)
        data = imputer.transform(data)
        scaler = PopulationScaler(inputCols=imputer.kept).fit(data)
        data = scaler.transform(data)
        data, cat_stages, vec_cols = _categorical_stages(data, categorical)
        assembler = VectorAssembler(inputCols=imputer.kept + vec_cols, outputCol=output,
                                    handleInvalid="keep")
        stages += [imputer, scaler, *cat_stages, assembler]
    finally:
        cached.unpersist()
    return PipelineModel(stages)


def fit_woe_preprocessor(df: DataFrame, label: str,
                         woe_cols: Sequence[str] = tuple(NUMERIC_FEATURES),
                         numeric: Sequence[str] = (),
                         categorical: Sequence[str] = tuple(CATEGORICAL_FEATURES),
                         threshold: float = 0.02, output: str = "features",
                         add_missing: bool = True) -> PipelineModel:
    """Fit the WoE preprocessing against ``label``.

    The vector always exists, even when no WoE column reaches the threshold.
    The fitted information values are available from the WoE stage
    (``information_values``).
    """
    woe_cols = list(woe_cols)
    numeric = [c for c in numeric if c not in woe_cols]
    categorical = list(categorical)
    stages = []
    cached = _inputs(df, [label, *woe_cols, *numeric, *categorical]).persist(
        StorageLevel.MEMORY_AND_DISK)
    data = cached
    try:
        if add_missing:
            ensure = EnsureColumns(inputCols=woe_cols + numeric + categorical)
            stages.append(ensure)
            data = ensure.transform(data)
        woe_imputer = MedianImputer(inputCols=woe_cols).fit(data)
        data = woe_imputer.transform(data)
        kept = woe_imputer.kept
        woe_out = [f"{c}__woe" for c in kept]
        encoder = WoEEncoder(inputCols=kept, outputCols=woe_out, labelCol=label).fit(data)
        data = encoder.transform(data)
        selected = select_by_iv(encoder.information_values or {c: 0.0 for c in kept}, kept,
                                threshold) if kept else []
        stages += [woe_imputer, encoder]
        num_imputer = MedianImputer(inputCols=numeric).fit(data) if numeric else None
        scaled: list[str] = []
        if num_imputer is not None:
            data = num_imputer.transform(data)
            scaler = PopulationScaler(inputCols=num_imputer.kept).fit(data)
            data = scaler.transform(data)
            scaled = num_imputer.kept
            stages += [num_imputer, scaler]
        data, cat_stages, vec_cols = _categorical_stages(data, categorical)
        assembler = VectorAssembler(
            inputCols=[f"{c}__woe" for c in selected] + scaled + vec_cols,
            outputCol=output, handleInvalid="keep")
        stages += [*cat_stages, assembler]
    finally:
        cached.unpersist()
    return PipelineModel(stages)
