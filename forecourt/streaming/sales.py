"""Streaming jobs over incoming sales and quotes. Each uses the same operators as its batch counterpart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.names import column
from forecourt.functions.text import category_case
from forecourt.operators import channels, kpis
from forecourt.operators.cleaning import CleaningSettings
from forecourt.operators.date_columns import parse_dates
from forecourt.operators.imputation import compute_fill_values, impute
from forecourt.operators.linear import LinearModel
from forecourt.operators.missing import nullify_missing_markers
from forecourt.operators.spelling import strip_columns
from forecourt.operators.validity import null_invalid_numbers, recompute_columns
from forecourt.plans.cleaning import SALES_SETTINGS
from forecourt.plans.revenue_model import (
    INPUTS,
    load_train_test_split,
    load_model,
    save_model,
    score_quotes,
)
from forecourt.runtime import new_staging_path
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.store import VersionedStore
from forecourt.sources.tables import read_table
from forecourt.streaming.arrivals import count_arrivals, filter_first_arrivals
from forecourt.streaming.runner import SNAPSHOTS, StreamJob, table_stream
from forecourt.streaming.state import running_totals


def live_kpis(sales: DataFrame) -> StreamJob:
    """Build a job that maintains the dashboard KPIs. The state is one row of totals per region and brand."""

    def publish(totals_df: DataFrame, output: OutputFolder, _: VersionedStore) -> None:
        output.table("kpis", kpis.region_kpis(totals_df))

    return StreamJob(
        kpis.totals(sales, "region", "brand"),
        "complete",
        publish,
        "kpis",
        keep=SNAPSHOTS,
    )


def live_channel_features(sales: DataFrame) -> StreamJob:
    """Build a job that maintains the channel feature table. Each batch writes only the channels with new sales.

    The state is each channel's totals per fuel type and brand.
    """

    def publish(batch_df: DataFrame, output: OutputFolder, _: VersionedStore) -> None:
        output.table("channel_features", channels.features_from_facets(batch_df))

    def get_latest_features(df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*channels.CHANNEL_KEYS).orderBy(
                F.desc("num_transactions")
            )
        )
        return df.withColumn("age", recency_rank).filter("age = 1").drop("age")

    facet_totals = running_totals(
        channels.facet_amounts(sales),
        channels.CHANNEL_KEYS,
        ("fuel_type", "brand"),
        "is_fuel",
    )
    return StreamJob(
        facet_totals, "update", publish, "channel_features", current=get_latest_features
    )


def _standardize_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return strip_columns(df, columns).withColumns(
        {name: category_case(column(name)) for name in columns}
    )


def get_or_create_fill_values(
    history: DataFrame, store_dir: str, settings: CleaningSettings = SALES_SETTINGS
) -> DataFrame:
    """Return a cleaning stream's fill values, computing them from ``history`` and storing them on first use.

    A resumed stream therefore imputes the same values, even if the history has grown since.
    """
    store = VersionedStore(history.sparkSession, f"{store_dir}/_fill_values")
    if store.last_number() >= 0:
        return store.latest("fill_values")
    roles = settings.roles(history)
    fill_values = compute_fill_values(
        nullify_missing_markers(history), roles.numbers, roles.texts
    )
    with store.commit() as output:
        return output.table(
            "fill_values", _standardize_categories(fill_values, ["fill_text"])
        )


def live_cleaning(
    raw_df: DataFrame, fills: DataFrame, settings: CleaningSettings = SALES_SETTINGS
) -> StreamJob:
    """Build a job that cleans and deduplicates manually entered rows as they arrive.

    A stream has no dataset-wide statistics, so all text is title-cased and missing values are imputed
    from ``fills`` (see ``get_or_create_fill_values``).
    """
    roles = settings.roles(raw_df)
    df = _standardize_categories(nullify_missing_markers(raw_df), roles.texts)
    df = count_arrivals(
        parse_dates(df, roles.dates, settings.dates, settings.day_first)
    )
    df = impute(
        null_invalid_numbers(df, settings.rules),
        roles.numbers,
        roles.texts,
        fills=fills,
    )

    def publish(batch_df: DataFrame, output: OutputFolder, _: VersionedStore) -> None:
        output.table("cleaned", filter_first_arrivals(batch_df))

    return StreamJob(
        recompute_columns(df, settings.formulas), "update", publish, "cleaned"
    )


def live_scoring(quotes: DataFrame, model_dir: str) -> StreamJob:
    """Build a job that predicts revenue for incoming quotes, using a saved model of either supported type."""
    model = load_model(quotes.sparkSession, model_dir)

    def publish(batch_df: DataFrame, output: OutputFolder, _: VersionedStore) -> None:
        output.table("scored_quotes", score_quotes(model, batch_df))

    return StreamJob(quotes, "append", publish, "scored_quotes")


def stream_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booked sales and return the dashboard KPIs."""
    return live_kpis(table_stream(spark, data_dir, "vehicle_sales")).catch_up()


def stream_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booked sales and return the channel feature table."""
    return live_channel_features(
        table_stream(spark, data_dir, "vehicle_sales")
    ).catch_up()


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sales as a stream, imputing missing values from the booked sales history."""
    store_dir = new_staging_path(spark, "cleaned")
    fill_values = get_or_create_fill_values(
        read_table(spark, data_dir, "vehicle_sales"), store_dir
    )
    return live_cleaning(
        table_stream(spark, data_dir, "vehicle_sales_raw"), fill_values
    ).catch_up(store_dir)


def stream_score_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model, then use it to score the quotes as a stream."""
    train_df, _ = load_train_test_split(spark, data_dir)
    model_dir = new_staging_path(spark, "linear-model")
    save_model(spark, LinearModel.fit(train_df, INPUTS), model_dir)
    return (
        live_scoring(table_stream(spark, data_dir, "sale_quotes"), model_dir)
        .catch_up()
        .drop("model_name")
    )
