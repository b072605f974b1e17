"""Request gating, profiles, scenarios and the end-to-end forecast job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack import operators as ops
from tickstack.functions.display import dollars, fixed, percent_text, signed_percent_text, thousands
from tickstack.operators import eligibility as gate
from tickstack.operators.model import BoostingParams
from tickstack.plans.inputs import (
    AS_OF, SEED, clean, history, latest_quotes, normalized_requests, requested,
)
from tickstack.plans.bars import FIVE_YEAR_OR_WHOLE_HISTORY_SQL
from tickstack.plans.board import LATEST_QUOTES_SQL
from tickstack.plans.training import build_training_table, fit_and_score
from tickstack.session import fresh_path
from tickstack.sources.bars import cluster_by_symbol


def symbol_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tickers upper-cased; empty ones rejected."""
    return normalized_requests(spark, data_dir)


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's status from its symbol's bar count."""
    counts = ops.bar_counts(history(spark, data_dir, requested(spark, data_dir)))
    return ops.request_status(normalized_requests(spark, data_dir), counts)


def history_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested symbol's bar count and gate."""
    symbols = requested(spark, data_dir)
    return ops.history_eligibility(symbols, history(spark, data_dir, symbols))


def stock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name, current price and bars used per requested symbol."""
    symbols = requested(spark, data_dir)
    return ops.stock_profile(history(spark, data_dir, symbols), latest_quotes(spark, data_dir, symbols))


def scenario_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of requested symbols that pass both gates and have a positive price."""
    return stock_profile(spark, data_dir).filter((F.col("data_points") >= gate.MIN_TRAIN_BARS) & (F.col("current_price") > 0))


def _scenario(spark, data_dir):
    return ops.price_scenario(scenario_profiles(spark, data_dir), seed=SEED)


def price_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 30-step clipped random walks from each forecast symbol's price."""
    return _scenario(spark, data_dir).select("symbol", "step", "daily_return", "price")


def forecast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario steps on calendar dates after the as-of date."""
    return ops.forecast_dates(_scenario(spark, data_dir), AS_OF).select(
        "symbol", "step", "forecast_date", "price")


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed 3% band around each scenario price."""
    return ops.forecast_band(_scenario(spark, data_dir)).select(
        "symbol", "step", "price", "upper", "lower")


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily forecast table with percent changes."""
    return ops.forecast_table(ops.forecast_dates(_scenario(spark, data_dir), AS_OF))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and final scenario price and the change between them."""
    return ops.forecast_summary(scenario_profiles(spark, data_dir), seed=SEED)


def format_forecast(table: DataFrame) -> DataFrame:
    """Display text of a forecast table."""
    return table.select("symbol", "step", "forecast_date", "day_label",
                        dollars("price").alias("price_text"),
                        percent_text("change_from_today").alias("change_from_today_text"),
                        percent_text("daily_change_pct").alias("daily_change_text"))


def forecast_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily forecast table as display text."""
    return format_forecast(forecast_table(spark, data_dir))


def format_summary(summary: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Display text of a forecast summary joined to accuracy figures by symbol."""
    acc = accuracy.select("symbol", "r2", "direction_accuracy", "percentage_accuracy",
                          "overall_accuracy")
    return summary.join(acc, "symbol", "left").select(
        "symbol",
        dollars("current_price").alias("current_price_text"),
        dollars("final_price").alias("final_price_text"),
        signed_percent_text("change_pct").alias("change_text"),
        thousands("data_points").alias("data_points_text"),
        fixed("r2", 3).alias("r2_text"),
        percent_text(F.col("direction_accuracy") * 100, 1).alias("direction_text"),
        percent_text(F.col("percentage_accuracy") * 100, 1).alias("percentage_text"),
        percent_text("overall_accuracy", 1).alias("overall_text"))


def forecast_summary_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary and stand-in accuracy figures as display text."""
    accuracy = ops.accuracy_report(ops.stand_in_scores(clean(spark, data_dir)))
    return format_summary(forecast_summary(spark, data_dir), accuracy)


def ticker_forecast_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        params: BoostingParams = BoostingParams(), as_of: str = AS_OF,
                        seed: int = SEED) -> DataFrame:
    """The forecast job end to end, one row per requested symbol.

    Gates each symbol, builds features and the training table for the ones
    that pass, trains one pooled model, scores its holdout, expands scenarios
    and writes the status, accuracy, forecast and summary tables.  A symbol
    failing a gate only changes its own status.
    """
    root = out_dir or fresh_path(spark, "forecast-run")
    symbols = requested(spark, data_dir)
    # Gates, profiles and features all read the same history: write it once.
    history(spark, data_dir, symbols, as_of).write.mode("overwrite").parquet(f"{root}/history")
    hist = cluster_by_symbol(spark.read.parquet(f"{root}/history"))
    status = ops.history_eligibility(symbols, hist)
    profile = ops.stock_profile(hist, latest_quotes(spark, data_dir, symbols))

    passing = status.filter(F.col("status") == gate.OK).select("symbol")
    ops.feature_table(hist.join(passing, "symbol", "left_semi")).write.mode("overwrite").parquet(f"{root}/features")
    table = cluster_by_symbol(spark.read.parquet(f"{root}/features"))
    invalid = ops.invalid_features(table).select("symbol", F.lit(True).alias("_invalid"))
    status = (status.join(invalid, "symbol", "left")
              .join(profile.select("symbol", F.col("current_price").alias("_price")), "symbol", "left")
              .withColumn("status", F.when((F.col("status") == gate.OK) & F.col("_invalid"),
                                           F.lit(gate.INVALID_FEATURES))
                          .when((F.col("status") == gate.OK)
                                & ~F.coalesce(F.col("_price") > 0, F.lit(False)),
                                F.lit(gate.NO_PRICE))
                          .otherwise(F.col("status")))
              .select("symbol", "status", "n_bars"))
    status.write.mode("overwrite").parquet(f"{root}/status")
    status = spark.read.parquet(f"{root}/status")
    ok = status.filter(F.col("status") == gate.OK).select("symbol")

    training = build_training_table(table.join(ok, "symbol", "left_semi"), f"{root}/training")
    scored = fit_and_score(spark, training, params, f"{root}/model")
    accuracy = ops.accuracy_metrics(scored)
    accuracy.write.mode("overwrite").parquet(f"{root}/accuracy")

    ok_profile = profile.join(ok, "symbol", "left_semi")
    scenario = ops.price_scenario(ok_profile, seed=seed)
    ops.forecast_table(ops.forecast_dates(scenario, as_of)).write.mode("overwrite").parquet(
        f"{root}/forecast")
    ops.forecast_summary(ok_profile, seed=seed).write.mode("overwrite").parquet(f"{root}/summary")

    summary = spark.read.parquet(f"{root}/summary")
    accuracy = spark.read.parquet(f"{root}/accuracy")
    is_ok = F.col("status") == gate.OK
    return (status.join(summary, "symbol", "left").join(accuracy, "symbol", "left")
            .select("symbol", "status",
                    F.when(is_ok, F.col("company_name")).alias("company_name"),
                    F.when(is_ok, F.col("current_price")).alias("current_price"),
                    F.when(is_ok, F.col("final_price")).alias("final_price"),
                    F.when(is_ok, F.col("change_pct")).alias("change_pct"),
                    F.col("n_bars").alias("data_points"),
                    *[F.when(is_ok, F.col(c)).alias(c) for c in
                      ("r2", "direction_accuracy", "percentage_accuracy", "overall_accuracy")]))


# Reference SQL (DuckDB, feed tables registered as views by name) for the
# profile job; the tests compare the job with it.

STOCK_PROFILE_SQL = f"""
WITH history AS ({FIVE_YEAR_OR_WHOLE_HISTORY_SQL}),
per_symbol AS (
    SELECT symbol, count(*) AS data_points, first(close ORDER BY trade_date DESC) AS last_close
    FROM history GROUP BY symbol
),
latest AS ({LATEST_QUOTES_SQL})
SELECT p.symbol, coalesce(q.long_name, p.symbol) AS company_name,
       coalesce(q.current_price, p.last_close) AS current_price, p.data_points
FROM per_symbol p LEFT JOIN latest q ON q.symbol = p.symbol
"""


def forecast_run_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the forecast job's summary with its pooled model's holdout accuracy.

    One row per requested symbol that passed every gate: prices, signed
    change, bar count, R squared and accuracy percentages, as the predictor
    page shows them.
    """
    run = ticker_forecast_run(spark, data_dir).filter(F.col("status") == gate.OK)
    summary = run.select("symbol", "current_price", "final_price", "change_pct", "data_points")
    accuracy = run.select("symbol", "r2", "direction_accuracy", "percentage_accuracy", "overall_accuracy")
    return format_summary(summary, accuracy)
