"""The lag model and recursive town forecasts.

The lag model learns a town-month mean price from the three previous monthly
means and the month's other panel means.  It is trained on the first 80% of
the lag training rows in (town, month) order and saved, with the town codes
it was trained with, under the work folder of the data location.

Note that ``psm`` is a mean of the same month's per-sale ratios, so together
with the area it nearly reveals the label; holdout scores of this model are
therefore optimistic and are not a measure of forecast accuracy.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatcast.functions import features as fx
from flatcast.operators import forecast, models
from flatcast.operators.cleaning import project_columns
from flatcast.operators import panel as pn
from flatcast.operators.metrics import regression_metrics
from flatcast.plans import series, tables
from flatcast.plans.series import NEWEST_SQL, START_STATE_SQL
from flatcast.plans.tables import CODES_SQL, PANEL_CTES, with_ctes
from flatcast.session import BUILD_LOCK, materialize, model_folder

HORIZON = 24


def model_path(spark: SparkSession, data_dir: str) -> str:
    return model_folder(spark, data_dir, "lag")


def panel_of(features: DataFrame) -> DataFrame:
    """The town panel of a feature table, materialized once (it is small)."""
    return materialize(pn.monthly_panel(features))


def training_of(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lag training rows of a feature table with their ordered ``split`` side, and the codes of all its towns."""
    return training_of_panel(panel_of(features))


def training_of_panel(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like :func:`training_of`, from a town panel that is already there."""
    codes = materialize(pn.alphabetical_codes(panel))
    return materialize(pn.ordered_split(pn.lag_training_set(panel, codes))), codes


def lag_split_of(features: DataFrame) -> DataFrame:
    return training_of(features)[0]


def start_state_of(features: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Each town's starting state, with the given town codes or those of the feature table."""
    return pn.forecast_start_state(panel_of(features), codes)


def fit_on(rows: DataFrame, **params) -> PipelineModel:
    """Fit the lag model on the train side of the split rows."""
    # The panel is bounded by towns x months, so its rows stay where they are.
    return models.fit(models.lag_pipeline(**params), rows.where(F.col("split") == "train"), spread=False)


def save(model: PipelineModel, codes: DataFrame, path: str, version: str | None = None) -> str:
    """Save the lag model with the town codes that it was trained with.

    The model knows towns by these codes only, and one new town shifts the codes of all that follow it in
    the alphabet.  So whoever scores with the model takes the codes from :func:`town_codes`.
    """
    return models.save_model(model, path, version, town_codes=codes)


def town_codes(spark: SparkSession, path: str) -> DataFrame:
    """The town codes of the newest lag model saved under ``path``."""
    return spark.read.parquet(models.newest_model(path) + "/town_codes")


def train_on(rows: DataFrame, codes: DataFrame, path: str, **params) -> PipelineModel:
    model = fit_on(rows, **params)
    save(model, codes, path)
    return model


def holdout_of(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(Actual, Predicted) over the test side of the split rows."""
    test = rows.where(F.col("split") == "test")
    return project_columns(scorer(model)(test), ["resale_price", "prediction"],
                           {"resale_price": "Actual", "prediction": "Predicted"})


def holdout_metrics(pairs: DataFrame) -> DataFrame:
    m = regression_metrics(pairs, "Actual", "Predicted")
    return m.select(F.col("rmse").alias("RMSE"), F.col("mae").alias("MAE"), F.col("r2").alias("R2_Score"),
                    F.col("mape").alias("MAPE (%)"))


def forecast_of(model: PipelineModel, features: DataFrame, codes: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of a feature table's towns; ``codes`` are the model's.  Prices of towns without a code are NULL."""
    return forecast_from(model, start_state_of(features, codes), horizon)


def forecast_from(model: PipelineModel, start: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of all towns from their starting states."""
    return forecast.recursive_forecast(start, scorer(model), horizon).select("year_month", "town", "resale_price")


def train_model(spark: SparkSession, data_dir: str, path: str | None = None, **params) -> PipelineModel:
    return train_on(*training_of(tables.sale_features(spark, data_dir)), path or model_path(spark, data_dir), **params)


def training_report(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """One row: the sizes of both sides of the split, and the model's errors on the test side."""
    sizes = rows.agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    errors = regression_metrics(holdout_of(model, rows), "Actual", "Predicted")
    return sizes.join(F.broadcast(errors), F.lit(True)).select("n_train", "n_test", "rmse", "mae", "r2", "mape")


def train_lag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the lag model; report split sizes and holdout errors."""
    rows, codes = training_of(tables.sale_features(spark, data_dir))
    return training_report(rows, train_on(rows, codes, model_path(spark, data_dir)))


def saved_folder(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> str:
    """The folder of this data location's lag model, trained first if absent.

    Whoever has the location's town panel passes it on, so that training doesn't parse all sales again.
    """
    path = model_path(spark, data_dir)
    with BUILD_LOCK:
        try:
            return models.newest_model(path)
        except FileNotFoundError:
            train_on(*training_of_panel(tables.town_panel(spark, data_dir) if panel is None else panel), path)
            return models.newest_model(path)


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    return models.load_model(saved_folder(spark, data_dir))


def scorer(model: PipelineModel):
    """A scorer adding the model's ``prediction`` (NULL for incomplete features)."""
    def apply(df: DataFrame) -> DataFrame:
        return models.score(model, df, models.LAG_MODEL_FEATURES)
    return apply


def lag_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = tables.town_panel(spark, data_dir)
    return holdout_of(models.load_model(saved_folder(spark, data_dir, panel)), training_of_panel(panel)[0])


def lag_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted town-month mean prices on the lag model's test rows."""
    return lag_holdout(spark, data_dir)


def lag_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R squared and MAPE (percent) of the lag model on its test rows."""
    return holdout_metrics(lag_holdout(spark, data_dir))


def forecast_town_prices(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Each eligible town's monthly mean price ``horizon`` months ahead, from the lag model."""
    panel = tables.town_panel(spark, data_dir)
    folder = saved_folder(spark, data_dir, panel)
    return forecast_from(models.load_model(folder), pn.forecast_start_state(panel, town_codes(spark, folder)), horizon)


def backtest_of(features: DataFrame, horizon: int = HORIZON, **params) -> DataFrame:
    """Forecasts of the last ``horizon`` known months from the months before them, beside what came true.

    The panel's months are independent, so cutting it gives what the earlier sales alone would.
    """
    panel = panel_of(features)
    cut = panel.select(F.add_months(F.max("year_month"), -horizon)).first()[0]
    known = panel.where(F.col("year_month") <= F.lit(cut))
    codes = pn.alphabetical_codes(known)
    model = models.fit(models.lag_pipeline(**params), pn.lag_training_set(known, codes), spread=False)
    start = materialize(pn.forecast_start_state(known, codes))
    steps = forecast.recursive_forecast(start, scorer(model), horizon).select("town", "year_month", F.col("resale_price").alias("predicted"))
    return (steps.join(start.select("town", "last_month", F.col("lag_1").alias("last_known")), "town")
            .join(panel.select("town", "year_month", F.col("resale_price").alias("actual")), ["town", "year_month"])
            .select("town", "year_month", fx.months_between_starts("year_month", "last_month").cast("int").alias("step"),
                    "actual", "last_known", "predicted"))


def backtest_errors(backtest: DataFrame) -> DataFrame:
    """Root mean squared and mean absolute percentage error per step, of the model and of the last known price."""
    columns = []
    for name in ("predicted", "last_known"):
        error = F.col(name) - F.col("actual")
        columns += [F.sqrt(F.avg(error * error)).alias(f"{name}_rmse"),
                    (F.avg(F.abs(F.try_divide(error, F.col("actual")))) * 100).alias(f"{name}_mape")]
    return backtest.groupBy("step").agg(F.count("*").alias("towns"), *columns)


def backtest_town_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far 24-month town forecasts miss, from forecasting the last 24 known months."""
    return backtest_of(tables.sale_features(spark, data_dir))


def with_ranges(forecasts: DataFrame, backtest: DataFrame) -> DataFrame:
    """Give each forecast the range that held the actual price in four of five backtest cases of its step.

    The width of a step's range is the smallest backtest miss that 4 (n + 1) / 5 of its n misses don't
    exceed; so many of n + 1 cases being alike, the next one lies inside with that chance.  With too few
    cases for that, there is no range.
    """
    miss = F.when(F.col("predicted") == 0, float("inf")).otherwise(F.abs(F.try_divide("actual", "predicted") - 1))
    ordered = Window.partitionBy("step").orderBy("miss")
    ranked = backtest.where("predicted is not null").select("step", miss.alias("miss")).select(
        "step", "miss", F.row_number().over(ordered).alias("k"), F.count("*").over(Window.partitionBy("step")).alias("cases"))
    widths = ranked.groupBy("step").agg(F.max("cases").alias("cases"), F.max(F.when(F.col("k") == F.ceil(4 * (F.col("cases") + 1) / 5), F.col("miss"))).alias("width"))
    steps = forecasts.withColumn("step", F.row_number().over(Window.partitionBy("town").orderBy("year_month")))
    return steps.join(widths, "step", "left").select(
        "year_month", "town", "step", "resale_price", (F.col("resale_price") * (1 - F.col("width"))).alias("low"),
        (F.col("resale_price") * (1 + F.col("width"))).alias("high"), F.coalesce("cases", F.lit(0)).cast("long").alias("cases"))


def forecast_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each town's 24-month forecast with a range that should hold the actual price in 80% of cases."""
    return with_ranges(forecast_town_prices(spark, data_dir), backtest_town_forecasts(spark, data_dir))


def forecast_with_weighted_lags(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The recursive forecast with the fixed weighted-lag rule, with each step's features."""
    return forecast.recursive_forecast(series.start_state(spark, data_dir), forecast.weighted_lag_rule, horizon)


WEIGHTED_STEPS_SQL = f"""steps AS (
  SELECT 1 AS k, town, last_month, lag_1, lag_2, lag_3, floor_area_sqm, flat_age AS start_age,
         storey_median, psm, town_index, lag_1 * 0.5 + lag_2 * 0.25 + lag_3 * 0.25 AS p
  FROM start
  UNION ALL
  SELECT k + 1, town, last_month, p, lag_1, lag_2, floor_area_sqm, start_age, storey_median, psm, town_index,
         p * 0.5 + lag_1 * 0.25 + lag_2 * 0.25
  FROM steps WHERE k < {HORIZON}
)"""

FORECAST_WITH_WEIGHTED_LAGS_SQL = with_ctes(*PANEL_CTES, CODES_SQL, NEWEST_SQL, START_STATE_SQL, WEIGHTED_STEPS_SQL,
                                            recursive=True, select="""
SELECT CAST(last_month + to_months(k) AS DATE) AS year_month, town, p AS resale_price, lag_1, lag_2, lag_3,
       floor_area_sqm, start_age + k / CAST(12.0 AS DOUBLE) AS flat_age, storey_median, psm,
       CAST(month(last_month + to_months(k)) AS INTEGER) AS month_num,
       CAST(year(last_month + to_months(k)) AS INTEGER) AS year, town_index
FROM steps""")
