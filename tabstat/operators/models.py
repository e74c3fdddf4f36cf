"""Thin, reusable layers over MLlib estimators.

Each function fits on a DataFrame and returns the fitted model (model-sized)
or a DataFrame of scores.  Feature vectors stay inside the operators; inputs
and results are plain columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import RFormula, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstat.operators.evaluate import cv_results
from tabstat.operators.features import hash_uniform


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def design_matrix(df: DataFrame, formula: str, features: str = "features", label: str = "label") -> DataFrame:
    """Expand ``y ~ a + b`` into a feature vector and label.  Each factor
    loses its first level in text order (``alphabetDesc`` indexes the base
    level last, and the last level is the one dropped)."""
    rf = RFormula(formula=formula, featuresCol=features, labelCol=label, stringIndexerOrderType="alphabetDesc", handleInvalid="skip")
    return rf.fit(df).transform(df)


def logistic_classify(df: DataFrame, features: Sequence[str], label: str, reg: float = 0.0, l1_ratio: float = 0.0):
    """Multinomial logistic regression with an elastic-net penalty."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=l1_ratio, family="multinomial")
    return lr.fit(assemble(df, features))


def tree_classify(df: DataFrame, features: Sequence[str], label: str, depth: int = 5, min_rows: int = 1, max_bins: int = 32):
    """Gini decision tree; categorical features come from nominal metadata."""
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=label, maxDepth=depth, minInstancesPerNode=min_rows, maxBins=max_bins)
    return tree.fit(assemble(df, features))


def tree_regress(df: DataFrame, features: Sequence[str], label: str, depth: int = 10, min_rows: int = 5, max_bins: int = 32, seed: int = 1):
    """Variance-split regression tree with at least ``min_rows`` per child."""
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=depth, minInstancesPerNode=min_rows, maxBins=max_bins, seed=seed)
    return tree.fit(assemble(df, features))


def forest_regress(df: DataFrame, features: Sequence[str], label: str, trees: int = 500, min_rows: int = 5, depth: int = 10, seed: int = 1):
    """Bagged regression trees trying a third of the features at each split."""
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=label, numTrees=trees, featureSubsetStrategy="onethird", minInstancesPerNode=min_rows,
        maxDepth=depth, subsamplingRate=1.0, bootstrap=True, seed=seed,
    )
    return rf.fit(assemble(df, features))


def impurity_importance(spark, model, names: Sequence[str], name_col: str = "feature") -> DataFrame:
    """Normalised impurity decrease per feature (sums to 1), ranked."""
    imp = model.featureImportances.toArray()
    df = spark.createDataFrame([(n, float(imp[i]) if i < len(imp) else 0.0) for i, n in enumerate(names)], f"{name_col} string, importance double")
    return df.withColumn("rank_no", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc(name_col))).cast("int"))


def predict_rows(model, df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Add ``prediction`` and, for classifiers, ``probability`` as an array."""
    data = assemble(df, features) if features is not None else df
    out = model.transform(data)
    if "probability" in out.columns:
        out = out.withColumn("probability", vector_to_array("probability"))
    drop = [c for c in ("features", "rawPrediction") if c in out.columns]
    return out.drop(*drop)


def hash_folds(df: DataFrame, key: str, folds: int, seed: int = 1, name: str = "fold") -> DataFrame:
    """A fold number 0..folds-1 fixed by the seed and the row key."""
    return df.withColumn(name, F.floor(hash_uniform(seed, key) * folds).cast("int"))


def grid_search_cv(
    df: DataFrame, estimator, grid: dict[str, Sequence], evaluator: Evaluator, folds: int = 5, fold_col: str = "fold", parallelism: int = 4
):
    """Mean held-out metric per grid point over hash folds, then a refit of
    the best point on all rows.  Returns ``(best_model, rows)`` where rows are
    ``(params..., mean_metric, is_best)`` in grid order."""
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(estimator.getParam(name), list(values))
    maps = sorted(builder.build(), key=lambda m: tuple(m[estimator.getParam(n)] for n in grid))
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=maps, evaluator=evaluator, foldCol=fold_col, numFolds=folds, parallelism=parallelism)
    model = cv.fit(df)
    rows = cv_results(list(grid), [{n: m[estimator.getParam(n)] for n in grid} for m in maps], model.avgMetrics)
    return model.bestModel, rows
