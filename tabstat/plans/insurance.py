"""Insurance jobs: summary, an exact seeded split, and models of log charges
(least squares, a pruned regression tree, a random forest) compared on the
test rows; plus k-means clustering with its elbow, silhouette and gap
curves and a principal-component view.

Models, splits and clusterings are computed once per session and state of
the input table and shared by the jobs that report on them.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.functions.scalars import log_transform
from tabstat.operators.cluster import (
    assemble,
    assign,
    cluster_summary,
    kmeans_best,
    kmeans_fits,
    principal_axes,
    relabel_by,
    silhouettes,
    squared_silhouette,
    total_wss,
    uniform_reference,
    wss_curve,
)
from tabstat.operators.evaluate import model_leaderboard
from tabstat.operators.features import hash_uniform, split_exact
from tabstat.operators.forest import grow_forest, score_forest
from tabstat.operators.linear import indicator_terms, ols_fit, score_linear, studentized_residuals
from tabstat.operators.ordering import row_ranks
from tabstat.operators.stats import summarize_table
from tabstat.operators.trees import (
    fill_stats,
    grow,
    leaf_expr,
    leaves,
    nodes,
    prune_small_gains,
    pruning_sequence,
    rule_text,
    subtree_for_alpha,
    subtree_with_leaves,
    value_expr,
    variables_used,
)
from tabstat.session import stored
from tabstat.sources.tables import load_table, table_version

PREDICTORS = ("age", "sex", "bmi", "children", "smoker", "region")
NUMERIC = ("age", "bmi", "children")
FACTORS = ("sex", "smoker", "region")
CLUSTER_COLUMNS = ("age", "bmi", "children", "charges", "log_charges")
ALL_COLUMNS = ("policy_id", "age", "sex", "bmi", "children", "smoker", "region", "charges")
SEED = 1
KMEANS_STARTS = 25
CURVE_STARTS = (1, 2, 3)
TREE_DEPTH = 30  # the most that Spark allows; leaf size and gain end the growth
MIN_LEAF_ROWS = 5
SMALLEST_GAIN = 0.01  # share of the root's deviance that a split must remove
FOREST_TREES = 500
FOREST_DEPTH = 30
FOREST_TRIED = 2  # a third of the predictors
PRUNED_LEAVES = 6
CV_FOLDS = 10
GAP_REFERENCES = 5

_CACHE: dict = {}


def _memo(spark: SparkSession, folder: str, name: str, build):
    key = (spark.sparkContext.applicationId, folder, table_version(spark, folder, "insurance_policies"), name)
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def policies(spark: SparkSession, folder: str) -> DataFrame:
    """Policies with ``log_charges`` (NULL when charges are not positive)."""
    df = load_table(spark, folder, "insurance_policies")
    return df.withColumn("log_charges", log_transform("charges"))


def split(spark: SparkSession, folder: str) -> DataFrame:
    """Policies with ``part``: exactly 70 percent train (seed 1)."""
    return _memo(
        spark, folder, "split",
        lambda: split_exact(policies(spark, folder), "policy_id", 0.7, SEED, [c for c in ALL_COLUMNS if c != "policy_id"]).checkpoint(),
    )


def train_rows(spark, folder):
    """The training side of the exact split."""
    return split(spark, folder).where(F.col("part") == "train")


def test_rows(spark, folder):
    """The test side of the exact split."""
    return split(spark, folder).where(F.col("part") == "test")


def insurance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, mean and missing count per numeric column; level counts per text column."""
    return summarize_table(policies(spark, folder), ["age", "bmi", "children", "charges", "log_charges"], list(FACTORS))


def insurance_exact_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 70 percent of the rows train, chosen by a seeded hash order."""
    return split(spark, folder).select("policy_id", "part")


# --- least squares ----------------------------------------------------------


def charge_terms(rows: DataFrame) -> dict:
    """Terms of the least-squares models of log charges, in the order of ``PREDICTORS``."""
    terms = {}
    for c in PREDICTORS:
        terms.update({c: F.col(c)} if c in NUMERIC else indicator_terms(rows, c))
    return terms


def _ols(spark, folder):
    def build():
        train = train_rows(spark, folder)
        terms = charge_terms(train)
        return ols_fit(train, "log_charges", terms), terms

    return _memo(spark, folder, "ols", build)


def linear_predictions(spark, folder) -> DataFrame:
    """Test rows scored by the least-squares model of log charges."""
    fit, terms = _ols(spark, folder)
    scored = score_linear(test_rows(spark, folder), fit.coefficients(), "predicted", terms)
    return scored.select("policy_id", F.col("log_charges").alias("actual"), "predicted")


def _mse(pred: DataFrame) -> DataFrame:
    return pred.agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("mse"))


def insurance_log_charges_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of log charges on the six attributes (factors as indicators
    against their first level), with fit statistics and the test error."""
    fit, _ = _ols(spark, folder)
    mse = _mse(linear_predictions(spark, folder)).first()["mse"]
    rows = [
        (t, float(b), float(s), float(tv), float(p), float(fit.r2), float(fit.adj_r2), float(mse) if mse is not None else None)
        for t, b, s, tv, p in zip(fit.terms, fit.estimate, fit.std_error, fit.t_value, fit.p_value)
    ]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, p_value double, r2 double, adj_r2 double, test_mse double"
    )


def charge_audit(df: DataFrame) -> DataFrame:
    """Policies by how far their charges depart from what their attributes suggest.

    Copies of a policy count once; policies without positive charges are left out.
    ``deviation`` measures each policy against a model fitted without it, so an
    extreme policy can't hide itself; the largest ones, high or low, come first."""
    charged = stored(df.where("charges > 0").dropDuplicates(["policy_id"]).withColumn("log_charges", F.log("charges")))
    terms = charge_terms(charged)
    told = studentized_residuals(charged, "log_charges", ols_fit(charged, "log_charges", terms), terms)
    # NULLs come last, so they stand as the smallest deviation there is.
    size = F.coalesce(F.abs("deviation"), F.lit(-1.0))
    ranked = row_ranks(told.select("policy_id", "charges", F.exp("fitted").alias("expected_charges"), "deviation", (-size).alias("_order")), [], ["_order", "policy_id"])
    return ranked.drop("_order")


def insurance_charge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All policies, those with the most unusual charges first, for auditors."""
    return charge_audit(load_table(spark, folder, "insurance_policies"))


# --- trees -------------------------------------------------------------------


def _feature_model(spark, folder):
    def build():
        stages = [StringIndexer(inputCol=f, outputCol=f"{f}_idx", stringOrderType="alphabetAsc", handleInvalid="keep") for f in FACTORS]
        stages.append(VectorAssembler(inputCols=[c if c in NUMERIC else f"{c}_idx" for c in PREDICTORS], outputCol="features"))
        return Pipeline(stages=stages).fit(train_rows(spark, folder))

    return _memo(spark, folder, "features", build)


def _feature_cols():
    return [F.col(c) if c in NUMERIC else F.col(f"{c}_idx") for c in PREDICTORS]


def _labels(spark, folder) -> dict[int, list[str]]:
    model = _feature_model(spark, folder)
    idx = {f"{f}_idx": list(st.labels) for f, st in zip(FACTORS, model.stages[: len(FACTORS)])}
    return {i: idx[f"{c}_idx"] for i, c in enumerate(PREDICTORS) if c in FACTORS}


def grow_tree(rows: DataFrame, features_model, seed: int = SEED):
    """MLlib regression tree (variance splits, at least 5 rows per child) on
    prepared rows, read back as a node tree with per-node statistics, with
    splits gaining under 1 percent of the root deviance left out."""
    prepared = features_model.transform(rows)
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="log_charges", maxDepth=TREE_DEPTH, minInstancesPerNode=MIN_LEAF_ROWS, maxBins=32, seed=seed)
    root = fill_stats(grow(prepared, tree, SMALLEST_GAIN), prepared, _feature_cols(), "log_charges")
    return prune_small_gains(root, SMALLEST_GAIN)


def _tree(spark, folder):
    return _memo(spark, folder, "tree", lambda: grow_tree(train_rows(spark, folder), _feature_model(spark, folder)))


def tree_predictions(spark, folder, root) -> DataFrame:
    """Test rows routed through a tree: predicted training-leaf mean and leaf id."""
    prepared = _feature_model(spark, folder).transform(test_rows(spark, folder))
    cols = _feature_cols()
    return prepared.select(
        "policy_id",
        F.col("log_charges").alias("actual"),
        value_expr(root, cols).alias("predicted"),
        leaf_expr(root, cols).cast("int").alias("leaf_id"),
    )


def insurance_tree_regress(spark: SparkSession, folder: str) -> DataFrame:
    """Size, variables used, residual mean deviance and test error of the regression tree."""
    root = _tree(spark, folder)
    n_train = root.n
    lv = leaves(root)
    rmd = sum(x.deviance for x in lv) / (n_train - len(lv)) if n_train > len(lv) else None
    mse = _mse(tree_predictions(spark, folder, root)).first()["mse"]
    return spark.createDataFrame(
        [(len(lv), variables_used(root, PREDICTORS), rmd, mse)],
        "n_leaves int, variables_used array<string>, residual_mean_deviance double, test_mse double",
    )


def insurance_tree_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per node: rule, rows, deviance, mean log charges and its
    exponential (a geometric mean of charges, not the mean charge)."""
    root = _tree(spark, folder)
    rules = rule_text(root, PREDICTORS, _labels(spark, folder))
    rows = [
        (nd.node_id, rules[nd.node_id], int(nd.n), float(nd.deviance), float(nd.mean), float(math.exp(nd.mean)), nd.is_leaf)
        for nd in sorted(nodes(root), key=lambda x: x.node_id)
    ]
    return spark.createDataFrame(
        rows, "node_id int, rule string, n_rows bigint, deviance double, fitted_log double, fitted_charges double, is_leaf boolean"
    )


def _pruned(spark, folder):
    return subtree_with_leaves(pruning_sequence(_tree(spark, folder)), PRUNED_LEAVES)


def insurance_pruned_tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by the 6-leaf subtree of the weakest-link sequence."""
    return tree_predictions(spark, folder, _pruned(spark, folder))


def insurance_tree_size_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-fold cross-validated deviance per subtree size of the pruning
    sequence: each fold's tree is pruned at the geometric mean of the size's
    alpha interval and scored on the held-out fold, all sizes in one pass."""
    root = _tree(spark, folder)
    seq = pruning_sequence(root)
    alphas = [a for a, _ in seq]
    betas = [math.sqrt(alphas[i] * alphas[i + 1]) if i + 1 < len(alphas) else alphas[i] for i in range(len(alphas))]
    train = train_rows(spark, folder)
    ranked = row_ranks(train.withColumn("_h", F.xxhash64(F.lit(SEED + 10), "policy_id")), [], ["_h", *ALL_COLUMNS])
    folded = ranked.withColumn("_fold", ((F.col("rank_no") - 1) % CV_FOLDS).cast("int")).drop("rank_no", "_h").checkpoint()
    fm = _feature_model(spark, folder)
    cols = _feature_cols()
    totals = np.zeros(len(seq))
    for f in range(CV_FOLDS):
        fold_tree = grow_tree(folded.where(F.col("_fold") != f), fm)
        fold_seq = pruning_sequence(fold_tree)
        held = fm.transform(folded.where(F.col("_fold") == f))
        errs = held.agg(
            *[F.sum(F.pow(value_expr(subtree_for_alpha(fold_seq, b), cols) - F.col("log_charges"), 2)).alias(f"e{i}") for i, b in enumerate(betas)]
        ).first()
        totals += np.array([errs[f"e{i}"] or 0.0 for i in range(len(seq))])
    rows = [(len(leaves(t)), float(a), float(e)) for (a, t), e in zip(seq, totals)]
    return spark.createDataFrame(rows, "n_leaves int, alpha double, cv_deviance double")


# --- forest ------------------------------------------------------------------


def _forest(spark, folder):
    def build():
        prepared = _feature_model(spark, folder).transform(train_rows(spark, folder))
        factors = [c in FACTORS for c in PREDICTORS]
        return grow_forest(prepared, "features", "log_charges", factors, FOREST_TREES, FOREST_TRIED, MIN_LEAF_ROWS, FOREST_DEPTH, SEED)

    return _memo(spark, folder, "forest", build)


def forest_predictions(spark, folder, rows: DataFrame | None = None) -> DataFrame:
    """Rows scored by the random forest (test rows by default)."""
    rows = rows if rows is not None else test_rows(spark, folder)
    prepared = _feature_model(spark, folder).transform(rows).select("policy_id", F.col("log_charges").alias("actual"), "features")
    return score_forest(_forest(spark, folder), prepared, "features", "predicted")


def insurance_forest_regress(spark: SparkSession, folder: str) -> DataFrame:
    """500 bagged trees (two predictors tried per split, leaves of at least 5
    rows) fitted on training rows; predictions for the test rows."""
    return forest_predictions(spark, folder)


def insurance_forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Each predictor's share of the squared error that all splits of all
    trees remove, ranked."""
    each = _forest(spark, folder).trees.select(F.posexplode("removed").alias("i", "removed"))
    removed = each.groupBy("i").agg(F.sum("removed").alias("removed"))
    names = spark.createDataFrame(list(enumerate(PREDICTORS)), "i int, predictor string").join(removed, "i", "left").fillna(0.0, ["removed"])
    share = F.try_divide(F.col("removed"), F.sum("removed").over(Window.partitionBy()))
    ranked = names.select("predictor", F.coalesce(share, F.lit(0.0)).alias("importance"))
    return ranked.withColumn("rank_no", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("predictor"))).cast("int"))


def permuted(test: DataFrame, column: str, seed: int) -> DataFrame:
    """``test`` with one column's values re-paired among the rows at random:
    rows in key order take the values of rows in seeded-hash order."""
    keys = [c for c in ALL_COLUMNS]
    by_key = row_ranks(test, [], keys, "_r")
    by_hash = row_ranks(test.withColumn("_h", F.xxhash64(F.lit(seed), F.lit(column), *[F.col(c) for c in keys])), [], ["_h", *keys], "_r")
    values = by_hash.select(F.col("_r"), F.col(column).alias("_v"))
    return by_key.join(values, "_r").withColumn(column, F.col("_v")).drop("_v", "_r")


def insurance_permutation_importance(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Rise in the forest's test MSE when one predictor is shuffled."""
    test = test_rows(spark, folder).select(*ALL_COLUMNS, "log_charges").checkpoint()
    base = _mse(forest_predictions(spark, folder, test)).first()["mse"]
    rows = []
    for p in PREDICTORS:
        shuffled = _mse(forest_predictions(spark, folder, permuted(test, p, seed))).first()["mse"]
        rows.append((p, float(shuffled - base)))
    df = spark.createDataFrame(rows, "predictor string, mse_increase double")
    return df.withColumn("rank_no", F.row_number().over(Window.orderBy(F.desc("mse_increase"), F.asc("predictor"))).cast("int"))


def insurance_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the linear model, pruned tree and forest, ranked."""
    errors = [
        _mse(linear_predictions(spark, folder)).select(F.lit("linear").alias("model"), "n_test", "mse"),
        _mse(tree_predictions(spark, folder, _pruned(spark, folder))).select(F.lit("pruned_tree").alias("model"), "n_test", "mse"),
        _mse(forest_predictions(spark, folder)).select(F.lit("forest").alias("model"), "n_test", "mse"),
    ]
    return model_leaderboard(errors)


# --- clustering ----------------------------------------------------------------


def cluster_points(spark, folder) -> DataFrame:
    """Policies with the clustering columns assembled into a feature vector."""
    return assemble(policies(spark, folder).where(F.col("log_charges").isNotNull()), CLUSTER_COLUMNS)


def _kmeans(spark, folder):
    return _memo(spark, folder, "kmeans", lambda: kmeans_best(cluster_points(spark, folder).cache(), 2, range(1, KMEANS_STARTS + 1)))


def clustered(spark, folder) -> DataFrame:
    """Policies with their cluster of the best two-cluster k-means solution."""
    model = _kmeans(spark, folder)
    return assign(cluster_points(spark, folder), model, relabel_by(model, CLUSTER_COLUMNS.index("charges")))


def insurance_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Two clusters, best of 25 starts; cluster 1 has the lower charges centre."""
    return cluster_summary(clustered(spark, folder), CLUSTER_COLUMNS).select(
        F.col("cluster").cast("int"), "size", *CLUSTER_COLUMNS, "cluster_wss"
    )


def _curve(spark, folder):
    return _memo(spark, folder, "curve", lambda: wss_curve(cluster_points(spark, folder).cache(), CLUSTER_COLUMNS, 10, CURVE_STARTS))


def insurance_wss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 (k = 1 exact)."""
    return spark.createDataFrame([(k, w) for k, w, _ in _curve(spark, folder)], "k int, wss double")


def insurance_silhouette_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean Euclidean silhouette of the clustering for each k = 2..10."""
    points, labels = cluster_points(spark, folder).withColumn("_pid", F.monotonically_increasing_id()), {}
    for k, _, model in _curve(spark, folder):
        if model is not None:
            labels[k] = f"k{k}"
            points = assign(points, model, {i: i + 1 for i in range(k)}).withColumnRenamed("cluster", labels[k])
    means = silhouettes(points, CLUSTER_COLUMNS, list(labels.values()), "_pid").first()
    rows = [(k, float(means[x])) for k, x in labels.items()]
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    return spark.createDataFrame([(k, v, k == best) for k, v in rows], "k int, mean_silhouette double, is_best boolean")


def insurance_squared_silhouette_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette over squared distances of the clustering for each
    k = 2..10.  Its cost grows with the rows, not with their pairs."""
    points = cluster_points(spark, folder)
    models = [(k, model) for k, _, model in _curve(spark, folder) if model is not None]
    rows = [(k, squared_silhouette(assign(points, model, {i: i + 1 for i in range(k)}))) for k, model in models]
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    return spark.createDataFrame([(k, v, k == best) for k, v in rows], "k int, mean_silhouette double, is_best boolean")


def insurance_gap_statistic(spark: SparkSession, folder: str, references: int = GAP_REFERENCES) -> DataFrame:
    """Gap statistic for k = 1..10: the mean log within-cluster sum of
    squares of uniform reference tables over the columns' ranges, minus the
    observed one; standard errors ``sd * sqrt(1 + 1/B)`` and the smallest k
    with ``gap(k) >= gap(k+1) - se(k+1)``."""
    points = cluster_points(spark, folder)
    # Observed and reference tables get the same single start, so neither is favoured.
    def log_wss(table: DataFrame) -> dict[int, float]:
        kept = table.cache()
        fits = kmeans_fits(kept, range(2, 11), [SEED])
        logs = {1: math.log(total_wss(kept, CLUSTER_COLUMNS))} | {k: math.log(m.summary.trainingCost) for k, m in fits.items()}
        kept.unpersist()
        return logs

    observed = log_wss(points)
    rng = points.agg(*[F.min(c).alias(f"lo_{c}") for c in CLUSTER_COLUMNS], *[F.max(c).alias(f"hi_{c}") for c in CLUSTER_COLUMNS]).first()
    ranges = {c: (float(rng[f"lo_{c}"]), float(rng[f"hi_{c}"])) for c in CLUSTER_COLUMNS}
    copies = Window.partitionBy("policy_id").orderBy("charges")
    base = points.select("policy_id", F.row_number().over(copies).alias("_row"))
    ref_logs = {k: [] for k in observed}
    for b in range(1, references + 1):
        ref = assemble(uniform_reference(base, CLUSTER_COLUMNS, ranges, b, ["policy_id"]), CLUSTER_COLUMNS)
        for k, value in log_wss(ref).items():
            ref_logs[k].append(value)
    rows = []
    for k in sorted(observed):
        logs = np.array(ref_logs[k])
        rows.append([k, observed[k], float(logs.mean()), float(logs.mean() - observed[k]), float(logs.std() * math.sqrt(1 + 1 / references))])
    chosen = rows[-1][0]
    for i in range(len(rows) - 1):
        if rows[i][3] >= rows[i + 1][3] - rows[i + 1][4]:
            chosen = rows[i][0]
            break
    return spark.createDataFrame(
        [(*r, r[0] == chosen) for r in rows], "k int, log_wss double, expected_log_wss double, gap double, std_error double, is_chosen boolean"
    )


def insurance_cluster_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Policies on the first two principal components of the standardised
    clustering columns (eigenvectors of their correlation matrix, each
    signed so its largest loading is positive), with their cluster."""
    assigned = clustered(spark, folder)
    mean, sd, _, vecs = principal_axes(assigned, CLUSTER_COLUMNS)
    z = [(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(CLUSTER_COLUMNS, mean, sd)]
    pc = [reduce(lambda a, b: a + b, [zi * F.lit(float(vecs[i, j])) for i, zi in enumerate(z)]) for j in range(2)]
    return assigned.select("policy_id", "cluster", pc[0].alias("pc1"), pc[1].alias("pc2"))


# --- reference SQL (DuckDB) ---------------------------------------------------

INSURANCE_SUMMARY_SQL = """
WITH p AS (SELECT *, CASE WHEN charges > 0 THEN ln(charges) END AS log_charges FROM insurance_policies),
long AS (
  SELECT 'age' AS column_name, age::DOUBLE AS value FROM p UNION ALL SELECT 'bmi', bmi FROM p
  UNION ALL SELECT 'children', children::DOUBLE FROM p UNION ALL SELECT 'charges', charges FROM p
  UNION ALL SELECT 'log_charges', log_charges FROM p
)
SELECT column_name, 'numeric' AS kind, NULL AS level, NULL::BIGINT AS n, min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_missing
FROM long GROUP BY column_name
UNION ALL SELECT 'sex', 'level', sex, count(*)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM p WHERE sex IS NOT NULL GROUP BY sex
UNION ALL SELECT 'smoker', 'level', smoker, count(*)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM p WHERE smoker IS NOT NULL GROUP BY smoker
UNION ALL SELECT 'region', 'level', region, count(*)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM p WHERE region IS NOT NULL GROUP BY region
"""
