"""Model jobs: demand quantile models, category elasticities, next-day
forecasts, reorder advice and answers to the lookup request log.

Trained models and reports are written below ``run_root(spark, data_dir)``
(inside the session's shared checkpoint folder). Scoring jobs reload the
stored models as long as the input files are the same. The steps of a job get
its ``tables``, so that daily facts and features are built once for all of them.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.metrics import accuracy_aggs
from shelfcast.operators import boosting, elasticity, forecasting, policy, selection
from shelfcast.operators.boosting import BoostSettings
from shelfcast.operators.forecasting import FORECAST_FEATURES, TARGET
from shelfcast.plans.build import Tables
from shelfcast.sources import layers
from shelfcast.streaming.request_answers import Lookups, answer

DEMAND_ALPHAS = [0.1, 0.5, 0.9]

def _models_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return posixpath.join(layers.run_root(spark, data_dir), "models", name)


def _reports_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return posixpath.join(layers.run_root(spark, data_dir), "reports", name)


def _train_rows(split_features: DataFrame, role: str = "train") -> DataFrame:
    return split_features.where(F.col("split") == role).select(
        "sale_date",
        *forecasting.feature_values(FORECAST_FEATURES),
        F.col(TARGET).alias("actual"),
        F.log1p(TARGET).alias("label"),
    )


# demand models

def _fingerprint(spark: SparkSession, data_dir: str, what: str) -> str:
    """Inputs and settings a stored model was trained from."""
    from shelfcast.sources.tables import table_path

    files = layers.input_fingerprint(
        spark, [table_path(data_dir, "product_catalog"), table_path(data_dir, "order_lines")]
    )
    return f"{what}|{files}"


def train_demand_models(
    spark: SparkSession, data_dir: str, settings: BoostSettings | None = None, tables: Tables | None = None
) -> tuple[dict, DataFrame]:
    """Fit the three quantile models on the rows on or before the cut-off,
    store them, and return them with the split feature table."""
    s = settings or BoostSettings()
    split = forecasting.with_split((tables or Tables(spark, data_dir)).stored_features)
    models = boosting.fit_quantile_models(
        _train_rows(split), FORECAST_FEATURES, "label", DEMAND_ALPHAS, s
    )
    boosting.save_models(spark, models, _models_dir(spark, data_dir, "demand_trees"), _fingerprint(spark, data_dir, repr(s)))
    return models, split


def stored_demand_models(
    spark: SparkSession, data_dir: str, settings: BoostSettings | None = None, tables: Tables | None = None
) -> dict:
    """Load the stored demand models. They are trained first unless models
    stored for ``data_dir`` were trained from the same input files with the
    same settings."""
    s = settings or BoostSettings()
    path = _models_dir(spark, data_dir, "demand_trees")
    if boosting.trained_from(spark, path) != _fingerprint(spark, data_dir, repr(s)):
        train_demand_models(spark, data_dir, s, tables)
    return boosting.load_models(spark, path, DEMAND_ALPHAS)


def _score(df: DataFrame, models: dict, floor: bool) -> DataFrame:
    """Low, median and high demand of feature rows, by key."""
    names = dict(zip(("demand_q10", "demand_q50", "demand_q90"), (models[a] for a in DEMAND_ALPHAS)))
    inputs = df.select("sale_date", *dict.fromkeys(["product_id", TARGET, *FORECAST_FEATURES]))
    units = {n: F.expm1(n) for n in names}
    return boosting.predict(inputs, names).select(
        "sale_date",
        "product_id",
        TARGET,
        *[(F.greatest(F.lit(0.0), v) if floor else v).alias(n) for n, v in units.items()],
    )


def demand_model_training(
    spark: SparkSession, data_dir: str, settings: BoostSettings | None = None
) -> DataFrame:
    """Train the three quantile demand models, save them, and report the
    median model's holdout accuracy and the q10-q90 holdout coverage."""
    models, split = train_demand_models(spark, data_dir, settings)
    test = _score(split.where(F.col("split") == "test"), models, floor=False)
    inside = (F.col(TARGET) >= F.col("demand_q10")) & (F.col(TARGET) <= F.col("demand_q90"))
    report = test.agg(
        *accuracy_aggs(TARGET, "demand_q50"),
        F.avg(inside.cast("double")).alias("coverage"),
    ).select(F.lit("quantile_q50").alias("model"), "mae", "rmse", "mape", "coverage")
    path = _reports_dir(spark, data_dir, "demand_evaluation")
    layers.write_csv_report(report, path)
    return spark.read.schema(report.schema).option("header", True).csv(path)


def quantile_forecast_holdout(
    spark: SparkSession, data_dir: str, settings: BoostSettings | None = None
) -> DataFrame:
    """Low, median and high forecasts (not floored) of every holdout row."""
    tables = Tables(spark, data_dir)
    models = stored_demand_models(spark, data_dir, settings, tables)
    split = forecasting.with_split(tables.stored_features)
    test = split.where(F.col("split") == "test")
    return _score(test, models, floor=False).select(
        "sale_date",
        "product_id",
        F.col(TARGET).alias("actual"),
        "demand_q10",
        "demand_q50",
        "demand_q90",
    )


def predict_demand(
    spark: SparkSession, data_dir: str, settings: BoostSettings | None = None, tables: Tables | None = None
) -> DataFrame:
    """Next-day demand per product, after training the models if those stored
    for ``data_dir`` come from other input files."""
    tables = tables or Tables(spark, data_dir)
    stored_demand_models(spark, data_dir, settings, tables)
    return newest_forecasts(spark, data_dir, tables.newest_rows)


def newest_forecasts(spark: SparkSession, data_dir: str, latest: DataFrame | None = None) -> DataFrame:
    """Next-day low, median and high demand per product from its newest
    feature row. Only loads models; a missing one is an error that names it.

    The newest observed row is scored as it is and labelled with the next
    day; its lags and calendar are not advanced. ``latest`` has the rows to score,
    by default those of all products."""
    models = boosting.load_models(spark, _models_dir(spark, data_dir, "demand_trees"), DEMAND_ALPHAS)
    rows = Tables(spark, data_dir).latest_features if latest is None else latest
    return _score(rows, models, floor=True).select(
        "product_id",
        F.date_add("sale_date", 1).alias("prediction_date"),
        "demand_q10",
        "demand_q50",
        "demand_q90",
    )


def forecast_report(spark: SparkSession, data_dir: str, tables: Tables | None = None) -> DataFrame:
    """Forecast lookup rows: the three quantiles and the width above the
    median, rounded to 2 places."""
    p = predict_demand(spark, data_dir, tables=tables)
    return p.select(
        "product_id",
        F.round(F.col("demand_q90") - F.col("demand_q50"), 2).alias("interval_width"),
        F.round("demand_q10", 2).alias("demand_q10"),
        F.round("demand_q50", 2).alias("demand_q50"),
        F.round("demand_q90", 2).alias("demand_q90"),
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, settings: BoostSettings | None = None
) -> DataFrame:
    """Refit the median model on each expanding fold and score its test dates."""
    s = settings or BoostSettings()
    split = forecasting.with_split(Tables(spark, data_dir).stored_features)
    folds = forecasting.time_series_folds(split).checkpoint()
    rows = _train_rows(split.withColumn("split", F.lit("train")))
    def one_fold(k: int) -> DataFrame:
        fold = folds.where(F.col("fold") == k)
        train = rows.join(fold.where(F.col("role") == "train").select("sale_date"), "sale_date", "left_semi")
        test = rows.join(fold.where(F.col("role") == "test").select("sale_date"), "sale_date", "left_semi")
        model = boosting.fit_quantile_models(train, FORECAST_FEATURES, "label", [0.5], s)[0.5]
        scored = boosting.predict(test, {"_p": model}).withColumn("_f", F.expm1("_p"))
        acc = scored.agg(*accuracy_aggs("actual", "_f"))
        n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
        return (
            acc.withColumn("_one", F.lit(1))
            .join(n_train.withColumn("_one", F.lit(1)), "_one")
            .select(
                F.lit(k).alias("fold"),
                "n_train",
                F.col("n_rows").alias("n_test"),
                "mae",
                "rmse",
                "mape",
            )
        )

    # The three refits are independent; Spark runs their jobs side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        return reduce(DataFrame.unionByName, list(pool.map(one_fold, (1, 2, 3))))


# elasticity

def elasticity_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category regression design for price elasticity."""
    return elasticity.elasticity_design(Tables(spark, data_dir).ml_features)


def train_elasticity(spark: SparkSession, data_dir: str, tables: Tables | None = None) -> None:
    """Fit and store all category regressions, with what they were fitted from."""
    design = elasticity.elasticity_design((tables or Tables(spark, data_dir)).stored_features)
    fits = elasticity.fit_categories(design)
    inputs = F.lit(_fingerprint(spark, data_dir, "elasticity"))
    root = _models_dir(spark, data_dir, "")
    layers.write_table(fits.withColumn("trained_from", inputs), root, "elasticity")
    summary = elasticity.elasticity_summary(layers.read_table(spark, root, "elasticity"))
    layers.write_csv_report(
        summary,
        _reports_dir(spark, data_dir, "elasticity_summary"),
        order_by=["price_elasticity", "l1_category_id"],
    )


def stored_elasticity_fits(spark: SparkSession, data_dir: str, tables: Tables | None = None) -> DataFrame:
    """Stored category regressions, fitted first unless the stored ones come
    from the same input files."""
    root, inputs = _models_dir(spark, data_dir, ""), _fingerprint(spark, data_dir, "elasticity")
    if layers.has_table(spark, root, "elasticity"):
        fits = layers.read_table(spark, root, "elasticity")
        other = fits.where(F.col("trained_from") != inputs)
        if other.isEmpty():
            return fits.drop("trained_from")
    train_elasticity(spark, data_dir, tables)
    return layers.read_table(spark, root, "elasticity").drop("trained_from")


def elasticity_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression per l1 category and report elasticity, label, R²
    and row count; models and the CSV summary are stored."""
    train_elasticity(spark, data_dir)
    return elasticity.elasticity_summary(stored_elasticity_fits(spark, data_dir))


def elasticity_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """All coefficients of every category regression."""
    return elasticity.elasticity_coefficients(stored_elasticity_fits(spark, data_dir))


def elasticity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of models and R² and elasticity summaries per label and overall."""
    summary = elasticity.elasticity_summary(stored_elasticity_fits(spark, data_dir))
    return elasticity.elasticity_overview(summary)


def elasticity_summary(spark: SparkSession, data_dir: str, tables: Tables | None = None) -> DataFrame:
    return elasticity.elasticity_summary(stored_elasticity_fits(spark, data_dir, tables))


# advice

def _advice_inputs(
    spark: SparkSession, data_dir: str, newest: DataFrame | None = None, tables: Tables | None = None
) -> DataFrame:
    """Newest feature row, forecasts and category elasticity per product, or of
    those in ``newest`` only."""
    tables = tables or Tables(spark, data_dir)
    stored_demand_models(spark, data_dir, tables=tables)
    newest = tables.newest_rows if newest is None else newest
    forecasts = newest_forecasts(spark, data_dir, newest)
    latest = newest.select(
        "product_id",
        "l1_category_id",
        F.concat("abc_class", "xyz_class").alias("abc_xyz"),
    )
    summary = elasticity_summary(spark, data_dir, tables).select(
        F.col("l1_category_id"), F.col("price_elasticity").alias("elasticity")
    )
    return (
        latest.join(forecasts, "product_id")
        .join(summary, "l1_category_id", "left")
        .select(
            "product_id",
            "prediction_date",
            F.col("demand_q10").alias("q10"),
            F.col("demand_q50").alias("q50"),
            F.col("demand_q90").alias("q90"),
            "elasticity",
            "abc_xyz",
        )
    )


def replenishment_advice(
    spark: SparkSession, data_dir: str, newest: DataFrame | None = None, tables: Tables | None = None
) -> tuple[DataFrame, DataFrame]:
    """Advice rows for every product with an elasticity, and the rejects
    (product_id, reason) for products whose category has none. With ``newest``
    feature rows only their products are scored."""
    inputs = _advice_inputs(spark, data_dir, newest, tables)
    ok = inputs.where(F.col("elasticity").isNotNull()).withColumn("upcoming_discount", F.lit(False))
    rejects = inputs.where(F.col("elasticity").isNull()).select(
        "product_id", F.lit("no_elasticity").alias("reason")
    )
    return policy.advice_rows(policy.apply_policy(ok)), rejects


def replenishment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder advice for every product; writes the advice and rejects tables."""
    advice, rejects = replenishment_advice(spark, data_dir)
    root = layers.run_root(spark, data_dir)
    layers.write_table(rejects, root, "replenishment_rejects")
    layers.write_table(advice, root, "replenishment_advice")
    return layers.read_table(spark, root, "replenishment_advice")


# lookup request log

_LOOKUP_SCHEMAS = {
    "forecasts": "product_id int, interval_width double, demand_q10 double, demand_q50 double, demand_q90 double",
    "segments": "product_id int, abc_class string, xyz_class string, abc_xyz_class string, demand_cov double",
    "elasticities": "category_id int, elasticity double",
    "advice": "product_id int, prediction_date date, q10 double, q50 double, q90 double, elasticity double, abc_xyz string",
}

_ROUTE_LOOKUPS = {
    "forecast": {"forecasts"},
    "segment": {"segments"},
    "elasticity": {"elasticities"},
    "recommendation": {"advice"},
}


def request_lookups(
    spark: SparkSession, data_dir: str, routes: list[str] | None = None, materialise: bool = False
) -> Lookups:
    """Product- and category-keyed answer tables from the current tables and
    stored models, built only for ``routes`` (default all); the others are
    empty. With ``materialise`` they are written below the run folder and
    read back, so a stream joins plain Parquet scans."""
    wanted = set().union(*[_ROUTE_LOOKUPS[r] for r in (routes or list(_ROUTE_LOOKUPS))])
    tables = Tables(spark, data_dir)
    # Segments alone need no stored feature table.
    newest = lambda: tables.latest_features if wanted == {"segments"} else tables.newest_rows
    builders = {
        "forecasts": lambda: forecast_report(spark, data_dir, tables),
        "segments": lambda: newest().select(
            "product_id", "abc_class", "xyz_class", "abc_xyz_class", "demand_cov"
        ),
        "elasticities": lambda: elasticity_summary(spark, data_dir, tables).select(
            F.col("l1_category_id").alias("category_id"), F.col("price_elasticity").alias("elasticity")
        ),
        "advice": lambda: _advice_inputs(spark, data_dir, tables=tables),
    }
    root = posixpath.join(layers.run_root(spark, data_dir), "lookups")
    out = {}
    for name, build in builders.items():
        if name not in wanted:
            out[name] = spark.createDataFrame([], _LOOKUP_SCHEMAS[name])
            continue
        df = build()
        if materialise:
            layers.write_table(df, root, name)
            df = layers.read_table(spark, root, name)
        out[name] = df
    return Lookups(**out)


def _answers_for(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    """Answers to the distinct requests of one route (repeated log rows are
    one request)."""
    reqs = (
        Tables(spark, data_dir)
        .requests.where(F.col("route") == route)
        .dropDuplicates(["request_id"])
    )
    return answer(reqs, request_lookups(spark, data_dir, routes=[route]))


def recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every recommendation request with advice under its own
    upcoming-discount flag (NULL as false), or not_found / no_elasticity."""
    return _answers_for(spark, data_dir, "recommendation").select(
        "request_id",
        "product_id",
        "upcoming_discount",
        "status",
        "prediction_date",
        "reorder_qty",
        "safety_stock",
        "demand_q10",
        "demand_q50",
        "demand_q90",
        "adjusted_demand",
        "price_elasticity",
        "abc_xyz",
        "urgency",
    )


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every forecast request from the forecast report, or not_found."""
    return _answers_for(spark, data_dir, "forecast").select(
        "request_id", "product_id", "status", "demand_q10", "demand_q50", "demand_q90", "interval_width"
    )


def segment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every segment request from the segment report, or not_found."""
    return _answers_for(spark, data_dir, "segment").select(
        "request_id", "product_id", "status", "abc_class", "xyz_class", "abc_xyz_class", "demand_cov"
    )


def elasticity_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every elasticity request from the stored elasticity results."""
    return _answers_for(spark, data_dir, "elasticity").select(
        "request_id", "category_id", "status", "elasticity"
    )


# model comparison

def _split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.with_split(Tables(spark, data_dir).stored_features)


def scale_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-fitted z-scores of nine numeric features and the training
    levels of six categorical features per feature row."""
    return selection.scale_and_encode(_split_features(spark, data_dir))


def _model_accuracy(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Train and test accuracy of one comparison model. The result is stored,
    and read again as long as the input files are the same."""
    path = _reports_dir(spark, data_dir, f"accuracy_{name}")
    inputs = _fingerprint(spark, data_dir, name)
    if layers.read_marker(spark, f"{path}_from") != inputs:
        split = _split_features(spark, data_dir).checkpoint()
        fit = {
            "ridge": selection.ridge_predictions,
            "random_forest": selection.random_forest_predictions,
            "gbt": selection.gbt_predictions,
        }[name]
        selection.split_accuracy(fit(split), name).write.mode("overwrite").parquet(path)
        layers.write_marker(spark, f"{path}_from", inputs)
    return spark.read.parquet(path)


def ridge_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge model on scaled and encoded features: train and test accuracy."""
    return _model_accuracy(spark, data_dir, "ridge")


def random_forest_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on fifteen unscaled features: train and test accuracy."""
    return _model_accuracy(spark, data_dir, "random_forest")


def gbt_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-loss boosted trees on fifteen features: train and test accuracy."""
    return _model_accuracy(spark, data_dir, "gbt")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge, random forest and boosted trees side by side (train and real
    test accuracy)."""
    # The three fits are independent; Spark runs their jobs side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        parts = list(pool.map(lambda n: _model_accuracy(spark, data_dir, n), ["ridge", "random_forest", "gbt"]))
    return selection.compare(parts)


def hyperparameter_search(
    spark: SparkSession, data_dir: str, n_iter: int = 15, seed: int = 42, grid: dict | None = None
) -> DataFrame:
    """Randomised search over boosted-tree settings scored on the expanding
    time folds, with the best setting refit and scored on the holdout."""
    split = _split_features(spark, data_dir).checkpoint()
    folds = forecasting.time_series_folds(split).checkpoint()
    return selection.hyperparameter_search(split, folds, n_iter=n_iter, seed=seed, grid=grid)
