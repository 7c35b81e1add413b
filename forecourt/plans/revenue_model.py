"""Sale revenue prediction: train and compare two regression models, and score new quotes."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.operators.duplicates import deduplicate_with_counts
from forecourt.operators.encoding import Encoder, ModelInputs
from forecourt.operators.evaluation import (
    compute_regression_metrics,
    estimate_density,
    compute_histogram,
)
from forecourt.operators.forest import ForestModel, ForestSettings
from forecourt.operators.history import (
    prepare_modelling_data,
    filter_plausible_sales,
    profile_sales_history,
    with_train_test_split,
)
from forecourt.operators.linear import LinearModel
from forecourt.operators.missing import null_counts
from forecourt.runtime import (
    checkpoint,
    run_in_parallel,
    new_staging_path,
    stage,
    staging_scope,
)
from forecourt.sources import filesystem
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.tables import read_table

INPUTS = ModelInputs()
TOP_FEATURES = 12

# The models are trained only on sales that meet this condition, so other quotes get a null prediction.
SCORABLE_CONDITION = (
    "coalesce(units_sold > 0 AND unit_price > 0 AND discount_pct IS NOT NULL, false)"
)

Model = LinearModel | ForestModel

_SCORE_COLUMNS = ("sale_id", "actual", "predicted", "residual")


@dataclass(frozen=True)
class Comparison:
    """Test-set ``metrics`` for both models, the ``best`` model and its ``scores``, and the fitted ``forest``."""

    metrics: DataFrame
    best: Model
    scores: DataFrame
    forest: ForestModel


def _split_train_test(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    return history.filter("split = 'train'"), history.filter("split = 'test'")


def score(model: Model, test: DataFrame) -> DataFrame:
    """Return the test rows with ``actual`` revenue, ``predicted`` revenue and the ``residual``."""
    predictions = model.predict(test).withColumnRenamed(INPUTS.target, "actual")
    return predictions.withColumn("residual", F.expr("actual - predicted"))


def compare_models(
    train: DataFrame, test: DataFrame, settings: ForestSettings | None = None
) -> Comparison:
    """Fit both models once and select the one with the higher test R-squared; ties go to the linear model."""

    def score_and_stage(model: Model) -> tuple[Model, DataFrame]:
        return model, stage(
            score(model, test).select(
                *_SCORE_COLUMNS, F.lit(model.name).alias("model_name")
            )
        )

    (linear, linear_scores), (forest, forest_scores), train_count = run_in_parallel(
        train.sparkSession,
        lambda: score_and_stage(LinearModel.fit(train, INPUTS)),
        lambda: score_and_stage(ForestModel.fit(train, INPUTS, settings)),
        train.count,
    )
    test_metrics = checkpoint(
        compute_regression_metrics(linear_scores.union(forest_scores), ["model_name"])
    )
    r2_by_model = {row.model_name: row.r2 or 0.0 for row in test_metrics.collect()}
    is_forest_best = r2_by_model.get(forest.name, 0.0) > r2_by_model.get(
        linear.name, 0.0
    )
    best_model, best_scores = (
        (forest, forest_scores) if is_forest_best else (linear, linear_scores)
    )
    metrics = test_metrics.select(
        "model_name",
        F.lit(train_count).cast("bigint").alias("train_rows"),
        *("test_rows", "zero_revenue_rows", "r2", "mae", "rmse", "mape"),
        (F.col("model_name") == best_model.name).alias("is_best"),
    )
    return Comparison(metrics, best_model, best_scores, forest)


def top_features(
    forest: ForestModel, train: DataFrame, count: int = TOP_FEATURES
) -> DataFrame:
    """Return the forest's top features by importance, with their rank as ``position``. Ties are broken by name."""
    top_importances = (
        forest.importances(train).orderBy(F.desc("importance"), "feature").limit(count)
    )
    return top_importances.selectExpr(
        "row_number() OVER (ORDER BY importance DESC, feature) AS position", "*"
    )


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save a linear or forest model with the scaling, bins and categories needed for scoring."""
    model.save(OutputFolder(spark, model_dir))


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model saved by ``save_model``."""
    model_state = json.loads(filesystem.read_text(spark, f"{model_dir}/model.json"))
    if model_state["name"] == ForestModel.name:
        return ForestModel.restore(model_state)
    return LinearModel.restore(spark, model_dir, model_state)


def score_quotes(model: Model, quotes: DataFrame) -> DataFrame:
    """Return each quote's ``scorable`` flag and ``predicted_revenue`` (null if not scorable)."""
    return model.predict(quotes).selectExpr(
        "quote_id",
        f"{SCORABLE_CONDITION} AS scorable",
        f"'{model.name}' AS model_name",
        f"if({SCORABLE_CONDITION}, predicted, NULL) AS predicted_revenue",
    )


def run_training(
    sales: DataFrame, output_dir: str, settings: ForestSettings | None = None
) -> DataFrame:
    """Train and compare both models, save the best one under ``model``, and return their metrics.

    Also writes the best model's test ``predictions`` and the reports ``precheck``, ``nulls_by_column``,
    ``metrics``, ``feature_importance`` and ``residual_histogram``.
    """
    out = OutputFolder(sales.sparkSession, output_dir)
    with staging_scope(out.spark):
        return _write_training(
            stage(with_train_test_split(deduplicate_with_counts(sales))), out, settings
        )


def _write_training(
    history: DataFrame, out: OutputFolder, settings: ForestSettings | None
) -> DataFrame:
    train, test = _split_train_test(history)
    sales_with_counts = history.drop("bucket", "split")

    def train_and_report() -> DataFrame:
        comparison = compare_models(train, test, settings)
        return run_in_parallel(
            out.spark,
            lambda: out.report("metrics", comparison.metrics, "model_name"),
            lambda: out.table("predictions", comparison.scores),
            lambda: out.report(
                "feature_importance", top_features(comparison.forest, train), "position"
            ),
            lambda: out.csv(
                "residual_histogram", compute_histogram(comparison.scores, "residual")
            ),
            lambda: save_model(out.spark, comparison.best, out.path("model")),
        )[0]

    return run_in_parallel(
        out.spark,
        train_and_report,
        lambda: out.report("precheck", profile_sales_history(sales_with_counts)),
        lambda: out.report("nulls_by_column", null_counts(sales_with_counts)),
    )[0]


def run_scoring(quotes: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score quotes with a saved model and write them to the ``scored_quotes`` table."""
    out = OutputFolder(quotes.sparkSession, output_dir)
    return out.table(
        "scored_quotes", score_quotes(load_model(out.spark, model_dir), quotes)
    )


def load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split booked sales into training and test sets, staged for repeated reads during fitting.

    Booked rows that share an ID are exact duplicates, so deduplicating on the model columns is sufficient.
    """
    sales = read_table(spark, data_dir, "vehicle_sales")
    return _split_train_test(
        stage(
            prepare_modelling_data(
                sales.select(INPUTS.key, *INPUTS.columns, INPUTS.target)
            ).drop("bucket")
        )
    )


def _fit_and_score_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = load_train_test_split(spark, data_dir)
    return score(LinearModel.fit(train, INPUTS), test)


def revenue_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear model and the random forest and compare them on the test set."""
    return run_training(
        read_table(spark, data_dir, "vehicle_sales"),
        new_staging_path(spark, "revenue-model"),
    )


def history_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile booked sales: missing values, duplicates, implausible rows and the date range of valid rows."""
    return profile_sales_history(read_table(spark, data_dir, "vehicle_sales"))


def sanity_filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate booked sales, drop rows with implausible amounts, and add ``sale_month``."""
    sales = filter_plausible_sales(read_table(spark, data_dir, "vehicle_sales"))
    return sales.withColumn("sale_month", month_start("sale_date"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modelling data partitioned by ``split`` and return each row's 80/20 train/test assignment."""
    modelling_data = prepare_modelling_data(
        read_table(spark, data_dir, "vehicle_sales")
    )
    partitioned_sales = OutputFolder.fresh(spark, "split").table(
        "sales", modelling_data, partition_by=["split"]
    )
    return partitioned_sales.select("sale_id", "bucket", "split", "revenue")


def encode_quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new quotes with an encoder fitted on the training set."""
    train, _ = load_train_test_split(spark, data_dir)
    encoded = Encoder.fit(train, INPUTS).encode(
        read_table(spark, data_dir, "sale_quotes")
    )
    numeric_exprs = (
        "z_units_sold AS z_units",
        "z_unit_price AS z_price",
        "z_discount_pct AS z_discount",
    )
    return encoded.selectExpr(
        "quote_id",
        *numeric_exprs,
        *[f"{name}_slot" for name in INPUTS.texts],
        "feature_count",
    )


def linear_revenue_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the linear model and return actual and predicted revenue per sale."""
    scores = _fit_and_score_linear_model(spark, data_dir).select(
        "sale_id", "all_seen", "actual", "predicted", "residual"
    )
    return OutputFolder.fresh(spark, "linear-scores").table("predictions", scores)


def linear_errors_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's test metrics per brand, excluding sales with unseen categories."""
    return compute_regression_metrics(
        _fit_and_score_linear_model(spark, data_dir).filter(
            "all_seen AND brand IS NOT NULL"
        ),
        ["brand"],
    )


def forest_revenue_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the random forest and return actual and predicted revenue per sale."""
    train, test = load_train_test_split(spark, data_dir)
    scores = score(ForestModel.fit(train, INPUTS), test).select(*_SCORE_COLUMNS)
    return OutputFolder.fresh(spark, "forest-scores").table("predictions", scores)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's twelve most important features."""
    train, _ = load_train_test_split(spark, data_dir)
    return top_features(ForestModel.fit(train, INPUTS), train)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the best model's residuals on the test set."""
    comparison = compare_models(*load_train_test_split(spark, data_dir))
    residuals = OutputFolder.fresh(spark, "residuals").table(
        "predictions", comparison.scores
    )
    bins = compute_histogram(residuals, "residual").withColumn(
        "model_name", F.lit(comparison.best.name)
    )
    return bins.select("bin", "model_name", "lower_bound", "upper_bound", "row_count")


def linear_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of the linear model's residuals to assess their normality."""
    return estimate_density(
        stage(_fit_and_score_linear_model(spark, data_dir).select("residual")),
        "residual",
    )


def score_quotes_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the best model, then predict revenue for new quotes."""
    model_dir = new_staging_path(spark, "revenue-model")
    save_model(
        spark, compare_models(*load_train_test_split(spark, data_dir)).best, model_dir
    )
    return run_scoring(
        read_table(spark, data_dir, "sale_quotes"),
        model_dir,
        new_staging_path(spark, "scored-quotes"),
    )
