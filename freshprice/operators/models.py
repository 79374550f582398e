"""Boosted-tree models for expiry risk and discount, trained and scored with MLlib.

Both models use 50 trees of depth 3, learning rate 0.1 and seed 42.  A
missing feature is encoded as a far-out sentinel inside the saved pipeline, so
the trees can route missing values to their own side of a split instead of
dropping the row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshprice.functions.money import clip_score
from freshprice.sources.sinks import path_exists
from freshprice.operators.features import FEATURES, RISK_FEATURE, require_rows

# Value that stands for a missing feature; far below any real feature value.
MISSING = -1.0e9
DISCOUNT_FEATURES = FEATURES + [RISK_FEATURE]
UNIT_FEATURES = FEATURES + ["stock", "hours_to_close", "discount"]


@dataclass(frozen=True)
class TreeParams:
    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42


PARAMS = TreeParams()


def _fill_missing(features: list[str], prefix: str) -> SQLTransformer:
    cols = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {MISSING} ELSE CAST({c} AS DOUBLE) END AS {prefix}{c}"
        for c in features
    )
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def risk_pipeline(params: TreeParams = PARAMS, weight: str | None = None) -> Pipeline:
    """Six features -> boosted-tree classifier of expiry_label (log loss)."""
    gbt = GBTClassifier(
        featuresCol="_risk_vec", labelCol="expiry_label", predictionCol="_risk_pred", maxIter=params.trees,
        maxDepth=params.depth, stepSize=params.learning_rate, seed=params.seed, lossType="logistic",
    )
    gbt.setRawPredictionCol("_risk_raw").setProbabilityCol("_risk_prob")
    if weight:
        gbt.setWeightCol(weight)
    return Pipeline(stages=[
        _fill_missing(FEATURES, "_r_"),
        VectorAssembler(inputCols=[f"_r_{c}" for c in FEATURES], outputCol="_risk_vec"),
        gbt,
    ])


def discount_pipeline(params: TreeParams = PARAMS, weight: str | None = None) -> Pipeline:
    """Six features plus expiry_risk -> boosted-tree regressor of discount_label (squared error)."""
    gbt = GBTRegressor(
        featuresCol="_disc_vec", labelCol="discount_label", predictionCol="_disc_raw",
        maxIter=params.trees, maxDepth=params.depth, stepSize=params.learning_rate, seed=params.seed,
        lossType="squared",
    )
    if weight:
        gbt.setWeightCol(weight)
    return Pipeline(stages=[
        _fill_missing(DISCOUNT_FEATURES, "_d_"),
        VectorAssembler(inputCols=[f"_d_{c}" for c in DISCOUNT_FEATURES], outputCol="_disc_vec"),
        gbt,
    ])


def units_pipeline(params: TreeParams = PARAMS) -> Pipeline:
    """Six features, stock, hours left and discount -> boosted-tree regressor of the units sold."""
    gbt = GBTRegressor(
        featuresCol="_unit_vec", labelCol="sold", predictionCol="units", maxIter=params.trees,
        maxDepth=params.depth, stepSize=params.learning_rate, seed=params.seed, lossType="squared",
    )
    return Pipeline(stages=[
        _fill_missing(UNIT_FEATURES, "_u_"),
        VectorAssembler(inputCols=[f"_u_{c}" for c in UNIT_FEATURES], outputCol="_unit_vec"),
        gbt,
    ])


def fit_units(rows: DataFrame) -> PipelineModel:
    return units_pipeline().fit(rows.withColumn("sold", F.col("sold").cast("double")))


def add_units(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Append the expected ``units`` sold."""
    return _drop_work(model.transform(df))


def _drop_work(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_r_", "_d_", "_u_", "_risk_", "_disc_vec", "_unit_vec"))])


def add_risk(df: DataFrame, risk_model: PipelineModel) -> DataFrame:
    """Append the class-1 probability as ``expiry_risk``."""
    scored = risk_model.transform(df)
    return _drop_work(scored.withColumn(RISK_FEATURE, vector_to_array("_risk_prob")[1]))


def add_discount(df: DataFrame, discount_model: PipelineModel) -> DataFrame:
    """Append the raw regressor output as ``raw_discount`` and its [0, 0.5] clip as ``model_discount``."""
    scored = discount_model.transform(df).withColumnRenamed("_disc_raw", "raw_discount")
    return _drop_work(scored.withColumn("model_discount", clip_score(F.col("raw_discount"), 0.0, 0.5)))


def fit_risk(train: DataFrame, params: TreeParams = PARAMS, weight: str | None = None) -> PipelineModel:
    return risk_pipeline(params, weight).fit(train)


def fit_discount(train: DataFrame, risk_model: PipelineModel, params: TreeParams = PARAMS,
                 weight: str | None = None) -> PipelineModel:
    """Fit the regressor on rows with a discount label, using in-sample risk as a feature."""
    rows = add_risk(train.filter(F.col("discount_label").isNotNull()), risk_model)
    return discount_pipeline(params, weight).fit(rows)


def score(df: DataFrame, risk_model: PipelineModel, discount_model: PipelineModel) -> DataFrame:
    """Both models in turn: expiry_risk, raw_discount and the clipped model_discount."""
    return add_discount(add_risk(df, risk_model), discount_model)


def save_models(risk_model: PipelineModel, discount_model: PipelineModel, location: str) -> None:
    risk_model.write().overwrite().save(f"{location}/risk")
    discount_model.write().overwrite().save(f"{location}/discount")


def models_present(spark, location: str) -> dict:
    return {name: path_exists(spark, f"{location}/{name}/metadata") for name in ("risk", "discount")}


def load_models(location: str) -> tuple[PipelineModel, PipelineModel]:
    return PipelineModel.load(f"{location}/risk"), PipelineModel.load(f"{location}/discount")


def load_or_train(frame: DataFrame, location: str, params: TreeParams = PARAMS) -> tuple:
    """Load both models; if either is missing, train both in order and save them together."""
    spark = frame.sparkSession
    present = models_present(spark, location)
    if all(present.values()):
        risk, disc = load_models(location)
        return risk, disc, False
    train = require_rows(frame, "the feature table").persist()
    risk = fit_risk(train, params)
    disc = fit_discount(train, risk, params)
    save_models(risk, disc, location)
    train.unpersist()
    return risk, disc, True


def run_folds(k: int, fit_fold, parallelism: int = 4) -> list:
    """Run one fit per fold concurrently; each fit submits its own Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        return list(pool.map(fit_fold, range(k)))
