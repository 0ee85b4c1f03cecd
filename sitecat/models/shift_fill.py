"""An additive log-odds model that predicts whether a shift will be filled.

Each feature of a shift (category, time of day, site rating, ...) contributes its historical effect on the
log-odds, and a per-site effect is fitted to the residuals. Each of the two stages is a single aggregation,
and the model is stored as two tables, so it scales to any number of sites.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.functions.numbers import floor_div, deterministic_sum
from sitecat.functions.text import or_default, strip_whitespace
from sitecat.functions.times import local_day, local_hour_of_day
from sitecat.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from sitecat.sources.storage import replacing

# Pseudo-count of shifts that shrinks each feature value's fill rate towards the overall rate.
FEATURE_SMOOTHING = 30.0
# Shrinkage for site effects, expressed as the inverse of their prior variance.
SITE_SMOOTHING = 5.0

_FEATURE_EFFECTS_SCHEMA = build_schema(trait=TEXT, value=TEXT, effect=DOUBLE)
_SITE_EFFECTS_SCHEMA = build_schema(facility_id=LONG, site_effect=DOUBLE)
_SCORE_DECIMALS = 4


def _feature_columns() -> dict[str, Column]:
    start_time = F.col("start_time_utc")
    return {
        "any_shift": F.lit(""),
        "category": F.upper(strip_whitespace(F.col("category"))),
        "specialization": F.col("specialization"),
        "capacity": F.col("capacity"),
        "external_visible": F.col("external_visible"),
        "weekend": F.weekday(local_day(start_time)) >= 5,
        "time_of_day": floor_div(local_hour_of_day(start_time), 6),
        "facility_type": F.col("facility_type"),
        "rating": (F.col("avg_review_rating") * 2).try_cast("int"),
    }


def build_features(shifts: DataFrame, sites: DataFrame) -> DataFrame:
    """Return distinct shifts with JSON-encoded features and a ``filled`` label: true, false if expired, else null."""
    label = F.when(
        F.col("status").isin("FILLED", "EXPIRED"), F.col("status") == "FILLED"
    ).alias("filled")
    key_columns = ("id", "facility_id", "start_time_utc")
    distinct_shifts = shifts.select(
        *key_columns,
        label,
        "category",
        "specialization",
        "capacity",
        "external_visible",
    ).distinct()
    site_attributes = sites.select(
        F.col("id").alias("facility_id"), "facility_type", "avg_review_rating"
    )
    encoded_features = [
        F.to_json(F.array(value)).alias(name)
        for name, value in _feature_columns().items()
    ]
    return skew_safe_join(distinct_shifts, site_attributes, "facility_id").select(
        *key_columns, "filled", *encoded_features
    )


@dataclass(frozen=True)
class FillModel:
    trait_effects: DataFrame
    site_effects: DataFrame

    @classmethod
    def fit(cls, features: DataFrame, path: str) -> "FillModel":
        """Fit the model on the labelled rows of ``features`` and save it to ``path``."""
        spark = features.sparkSession
        examples = features.filter(F.col("filled").isNotNull())
        with replacing(spark, path) as staging:
            _fit_feature_effects(examples).write.parquet(f"{staging}/trait_effects")
            feature_effects = _read_feature_effects(spark, staging)
            _fit_site_effects(
                _with_feature_log_odds(examples, feature_effects)
            ).write.parquet(f"{staging}/site_effects")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FillModel":
        site_effects = spark.read.schema(_SITE_EFFECTS_SCHEMA).parquet(
            f"{path}/site_effects"
        )
        return cls(_read_feature_effects(spark, path), site_effects)

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``fill_probability``. Feature values and sites not seen in training have no effect."""
        with_effects = skew_safe_join(
            _with_feature_log_odds(features, self.trait_effects),
            self.site_effects,
            "facility_id",
        )
        probability = _probability(F.col("log_odds") + or_default("site_effect", 0.0))
        return with_effects.select(
            *features.columns, probability.alias("fill_probability")
        )


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    return F.ln(probability / (1 - probability))


def _fit_feature_effects(examples: DataFrame) -> DataFrame:
    """Fit each feature value's log-odds relative to the intercept, which is stored in the constant first feature."""
    feature_names = list(_feature_columns())
    counts = (
        examples.unpivot("filled", feature_names, "trait", "value")
        .groupBy("trait", "value")
        .agg(F.count_if("filled").alias("filled"), F.count("*").alias("shifts"))
    )
    is_intercept = F.col("trait") == feature_names[0]
    overall_rate = (
        counts.filter(is_intercept)
        .agg((F.sum("filled") + 1) / (F.sum("shifts") + 2))
        .scalar()
    )
    smoothed_rate = (F.col("filled") + FEATURE_SMOOTHING * overall_rate) / (
        F.col("shifts") + FEATURE_SMOOTHING
    )
    base_log_odds = F.when(is_intercept, 0.0).otherwise(_log_odds(overall_rate))
    return counts.select(
        "trait", "value", (_log_odds(smoothed_rate) - base_log_odds).alias("effect")
    )


def _with_feature_log_odds(df: DataFrame, feature_effects: DataFrame) -> DataFrame:
    """Add ``log_odds`` by summing the effects for each distinct feature combination and joining back to ``df``."""
    feature_names = list(_feature_columns())
    combinations = (
        df.select(*feature_names)
        .distinct()
        .withColumn("combination", F.struct(*feature_names))
    )
    feature_values = combinations.unpivot(
        "combination", feature_names, "trait", "value"
    )
    grouped_effects = skew_safe_join(
        feature_values, feature_effects, ["trait", "value"]
    ).groupBy("combination")
    log_odds_lookup = grouped_effects.agg(
        or_default(deterministic_sum(F.col("effect")), 0.0).alias("log_odds")
    )
    return skew_safe_join(
        df, log_odds_lookup.select("combination.*", "log_odds"), feature_names
    )


def _read_feature_effects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FEATURE_EFFECTS_SCHEMA).parquet(f"{path}/trait_effects")


def _fit_site_effects(examples: DataFrame) -> DataFrame:
    """Fit each site's effect with a single Newton step, starting from the feature log-odds."""
    predicted = _probability(F.col("log_odds"))
    gradient = deterministic_sum(F.col("filled").cast("int") - predicted)
    hessian = deterministic_sum(predicted * (1 - predicted)) + SITE_SMOOTHING
    return (
        examples.dropna(subset="facility_id")
        .groupBy("facility_id")
        .agg((gradient / hessian).alias("site_effect"))
    )


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the number of labelled ``shifts`` and the area under their ROC curve as ``auc``.

    Probabilities are binned to four decimals first, so the window sorts at most 10,001 rows.
    """
    bins = scored.groupBy(
        F.floor(F.col("fill_probability") * 10**_SCORE_DECIMALS).alias("bin")
    ).agg(
        F.count_if("filled").cast("double").alias("filled"),
        F.count_if(~F.col("filled")).alias("expired"),
    )
    expired_below = F.sum("expired").over(Window.orderBy("bin")) - F.col("expired") / 2
    concordant_pairs = F.sum(F.col("filled") * F.col("expired_below"))
    return bins.withColumn("expired_below", expired_below).agg(
        or_default(F.sum(F.col("filled") + F.col("expired")), 0)
        .cast("bigint")
        .alias("shifts"),
        F.try_divide(concordant_pairs, F.sum("filled") * F.sum("expired")).alias("auc"),
    )
