"""Machine learning jobs for imputation and forecasting. Each job reports its performance on held-out data."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.defaults import HOLDOUT_DAYS, HOLDOUT_START
from sitecat.models import demand, salary, shift_fill, site_type
from sitecat.reporting import log_metrics
from sitecat.sources.schemas import FACILITIES, OFFERS, SHIFTS
from sitecat.sources.storage import materialize, resolve_output_folder, write_parquet
from sitecat.sources.tables import InputSource, read_table


def predict_site_type(
    spark: SparkSession, data: InputSource, *, output: str | None = None
) -> DataFrame:
    """Predict each site's type from its name and specializations, without using its own label."""
    predictions = site_type.predict_types(read_table(spark, data, FACILITIES))
    stored_predictions = write_parquet(
        predictions, f"{resolve_output_folder(spark, output)}/predicted_site_types"
    )
    log_metrics(
        "predict_site_type",
        **stored_predictions.agg(*site_type.accuracy_metrics()).first().asDict(),
    )
    return stored_predictions


def estimate_offer_salary(
    spark: SparkSession, data: InputSource, *, output: str | None = None
) -> DataFrame:
    """Estimate each offer's pay, to impute missing values and benchmark stated ones."""
    estimates = salary.estimate_pay(
        read_table(spark, data, OFFERS), read_table(spark, data, FACILITIES)
    )
    stored_estimates = write_parquet(
        estimates, f"{resolve_output_folder(spark, output)}/estimated_salaries"
    )
    log_metrics(
        "estimate_offer_salary",
        **stored_estimates.agg(*salary.error_metrics()).first().asDict(),
    )
    return stored_estimates


def predict_shift_fill(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    holdout_start: datetime = HOLDOUT_START,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Train and save a model on shifts before ``holdout_start``, then predict the fill probability of the rest."""
    start_time = F.col("start_time_utc")
    cutoff = F.lit(holdout_start)
    shifts = read_table(spark, data, SHIFTS)
    sites = read_table(spark, data, FACILITIES)
    features = materialize(
        shift_fill.build_features(shifts.filter(start_time.isNotNull()), sites),
        "shift-traits",
    )
    model = shift_fill.FillModel.fit(
        features.filter(start_time < cutoff),
        f"{resolve_output_folder(spark, output)}/fill_model",
    )
    predictions = model.score(features.filter(start_time >= cutoff))
    holdout = predictions.filter(
        start_time < F.lit(holdout_start + timedelta(days=holdout_days))
    )
    log_metrics(
        "predict_shift_fill", **shift_fill.compute_auc(holdout).first().asDict()
    )
    return predictions.select("id", "filled", "fill_probability")


def forecast_daily_shifts(
    spark: SparkSession,
    data: InputSource,
    *,
    holdout_start: datetime = HOLDOUT_START,
    holdout_days: int = HOLDOUT_DAYS,
    half_life_weeks: float = demand.HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast daily nurse and assistant shift counts from all earlier shifts, and return them with the actuals."""
    start_date = holdout_start.astimezone(UTC).date()
    return demand.forecast_demand(
        read_table(spark, data, SHIFTS),
        start_date,
        holdout_days,
        half_life_weeks=half_life_weeks,
    )
