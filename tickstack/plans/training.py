"""Training-data and model jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack import operators as ops
from tickstack.operators.model import BoostingParams, gbt_fit, gbt_predict
from tickstack.plans.bars import CLEAN_BARS_SQL
from tickstack.plans.features import FIVE_YEAR_HISTORY_ALL_SYMBOLS_SQL, feature_frame
from tickstack.plans.inputs import clean
from tickstack.session import fresh_path

SHARED_CUTOFF = "2026-03-31"


def next_close_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's next close; each symbol's last row dropped."""
    return ops.next_close_label(feature_frame(spark, data_dir)).select(
        "symbol", "trade_date", "close", "target")


def feature_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design rows: the features array and the target."""
    return ops.feature_rows(feature_frame(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features z-scored per symbol over all labelled rows."""
    return ops.standardize(ops.feature_rows(feature_frame(spark, data_dir)))


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 85% of each symbol's labelled rows for training, the rest for testing."""
    labelled = ops.next_close_label(feature_frame(spark, data_dir))
    return ops.chrono_split(labelled).select("symbol", "trade_date", "row_number", "split")


def standardize_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features z-scored per symbol with statistics of the training rows only."""
    split = ops.chrono_split(ops.feature_rows(feature_frame(spark, data_dir)))
    return (ops.standardize(split, F.col("split") == ops.dataset.TRAIN)
            .select("symbol", "trade_date", "features", "target"))


def shared_cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """All symbols split at one date, so no training row postdates a test row."""
    labelled = ops.next_close_label(feature_frame(spark, data_dir))
    return ops.shared_cutoff_split(labelled, SHARED_CUTOFF).select("symbol", "trade_date", "split")


def build_training_table(table: DataFrame, path: str) -> DataFrame:
    """Write the training table and return it read back (cutting the lineage)."""
    rows = ops.training_rows(table)
    rows.sortWithinPartitions("symbol", "trade_date").write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def training_set_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardized features, next-close targets and splits for trainable symbols."""
    return build_training_table(feature_frame(spark, data_dir), out_dir or fresh_path(spark, "training"))


def fit_and_score(spark: SparkSession, training: DataFrame,
                  params: BoostingParams = BoostingParams(),
                  model_dir: str | None = None) -> DataFrame:
    """Fit the pooled model, save it, and return holdout predictions.

    With no training rows (no symbol passed the gates) there is no model and
    the predictions are empty, so the run still answers every symbol.
    """
    if training.filter(F.col("split") == ops.dataset.TRAIN).limit(1).count() == 0:
        return spark.createDataFrame([], "symbol string, trade_date date, target double, prediction double")
    model = gbt_fit(training, params)
    model.write().overwrite().save(model_dir or fresh_path(spark, "model"))
    return gbt_predict(model, training)


def gbt_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled model on all trainable symbols; returns feature importances."""
    training = training_set_build(spark, data_dir)
    model = gbt_fit(training)
    model.write().overwrite().save(fresh_path(spark, "model"))
    weights = model.featureImportances.toArray().tolist()
    rows = [(i, name, float(weights[i])) for i, name in enumerate(ops.FEATURE_NAMES)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-close predictions for every test row from one pooled model."""
    return fit_and_score(spark, training_set_build(spark, data_dir))


def model_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded holdout accuracy of the pooled model per symbol."""
    scored = holdout_predictions(spark, data_dir)
    return (ops.with_grades(ops.accuracy_metrics(scored))
            .select("symbol", F.col("n").alias("n_test"), "r2", "direction_accuracy",
                    "percentage_accuracy", "overall_accuracy", "r2_grade", "direction_grade",
                    "overall_grade"))


def _stand_in(spark, data_dir):
    return ops.stand_in_scores(clean(spark, data_dir))


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and MAPE of "tomorrow equals today" per symbol."""
    return ops.accuracy_metrics(_stand_in(spark, data_dir)).select(
        "symbol", "n", "mae", "mse", "rmse", "mape")


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination per symbol."""
    return ops.accuracy_metrics(_stand_in(spark, data_dir)).select("symbol", "r2")


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of consecutive days the prediction moved like the target."""
    return ops.accuracy_metrics(_stand_in(spark, data_dir)).select("symbol", "direction_accuracy")


def percentage_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of predictions within 2% of the target."""
    return ops.accuracy_metrics(_stand_in(spark, data_dir)).select("symbol", "percentage_accuracy")


def overall_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One minus MAE over the mean target, on a 0 to 100 scale."""
    return ops.accuracy_metrics(_stand_in(spark, data_dir)).select("symbol", "overall_accuracy")


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, direction, within-2% and overall accuracy with grades."""
    return ops.accuracy_report(_stand_in(spark, data_dir))


# Reference SQL (DuckDB, feed tables registered as views by name) for the
# stand-in accuracy measures; the tests compare the jobs with it.

STAND_IN_METRICS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
scored AS (
    SELECT symbol, trade_date,
           lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS y, close AS p
    FROM clean
),
kept AS (SELECT * FROM scored WHERE y IS NOT NULL AND p IS NOT NULL),
paired AS (
    SELECT *, lag(y) OVER w IS NOT NULL AS has_prev,
           y - lag(y) OVER w > 0 AS up_y, p - lag(p) OVER w > 0 AS up_p
    FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
agg AS (
    SELECT symbol, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
           avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
           sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst,
           min(y) AS ymin, max(y) AS ymax, max(abs(y - p)) AS emax, avg(y) AS ymean,
           avg(CASE WHEN has_prev THEN CAST(up_y = up_p AS DOUBLE) END) AS direction_accuracy,
           avg(CASE WHEN y <> 0 AND abs((y - p) / y) <= 0.02 THEN 1.0 ELSE 0.0 END) AS percentage_accuracy
    FROM paired GROUP BY symbol
),
metrics AS (
    SELECT *, sqrt(mse) AS rmse,
           CASE WHEN n < 2 THEN NULL
                WHEN ymin = ymax THEN CASE WHEN emax = 0 THEN 1.0 ELSE 0.0 END
                ELSE 1 - sse / sst END AS r2,
           CASE WHEN ymean <= 0 THEN 0.0 ELSE greatest(0.0, 100 * (1 - mae / ymean)) END AS overall_accuracy
    FROM agg
)
"""

ERROR_METRICS_SQL = STAND_IN_METRICS_SQL + "SELECT symbol, n, mae, mse, rmse, mape FROM metrics"
R2_SCORE_SQL = STAND_IN_METRICS_SQL + "SELECT symbol, r2 FROM metrics"
DIRECTION_ACCURACY_SQL = STAND_IN_METRICS_SQL + "SELECT symbol, direction_accuracy FROM metrics"
PERCENTAGE_ACCURACY_SQL = STAND_IN_METRICS_SQL + "SELECT symbol, percentage_accuracy FROM metrics"
OVERALL_ACCURACY_SQL = STAND_IN_METRICS_SQL + "SELECT symbol, overall_accuracy FROM metrics"
ACCURACY_REPORT_SQL = STAND_IN_METRICS_SQL + """
SELECT symbol, r2, direction_accuracy, percentage_accuracy, overall_accuracy,
       CASE WHEN r2 > 0.8 THEN 'Good' ELSE 'Needs Improvement' END AS r2_grade,
       CASE WHEN direction_accuracy > 0.7 THEN 'Excellent' ELSE 'Good' END AS direction_grade,
       CASE WHEN overall_accuracy > 85 THEN 'Excellent' ELSE 'Good' END AS overall_grade
FROM metrics
"""

LABELLED_ROWS_SQL = f"""
WITH history AS ({FIVE_YEAR_HISTORY_ALL_SYMBOLS_SQL}),
filled AS (
    SELECT symbol, trade_date,
           coalesce(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS close
    FROM history
),
labelled AS (
    SELECT symbol, trade_date, close,
           lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS target,
           lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_day
    FROM filled
)
SELECT symbol, trade_date, close, target FROM labelled WHERE next_day IS NOT NULL
"""

NEXT_CLOSE_LABEL_SQL = LABELLED_ROWS_SQL

CHRONO_SPLIT_SQL = f"""
WITH labelled AS ({LABELLED_ROWS_SQL}),
counted AS (
    SELECT symbol, trade_date, count(*) OVER (PARTITION BY symbol) AS n,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS INTEGER) AS row_number
    FROM labelled
)
SELECT symbol, trade_date, row_number,
       CASE WHEN row_number <= floor(CAST(0.85 AS DOUBLE) * n) THEN 'train' ELSE 'test' END AS split
FROM counted WHERE n >= 300
"""

SHARED_CUTOFF_SPLIT_SQL = f"""
WITH labelled AS ({LABELLED_ROWS_SQL}),
counted AS (SELECT symbol, trade_date, count(*) OVER (PARTITION BY symbol) AS n FROM labelled)
SELECT symbol, trade_date,
       CASE WHEN trade_date <= DATE '2026-03-31' THEN 'train' ELSE 'test' END AS split
FROM counted WHERE n >= 300
"""
