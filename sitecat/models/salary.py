"""Pay estimation for offers: the median of similar offers, adjusted for skills and city.

Offers with a salary are assigned to folds by id, and those without form one extra fold. Each fold's model is
trained on the other folds only, so estimates are out-of-fold and an offer's own salary cannot leak into its
estimate. The model works on log pay, and uses medians and clipped residuals to be robust to mistyped amounts.
"""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.functions.columns import make_struct
from sitecat.functions.numbers import clamp, deterministic_sum
from sitecat.functions.text import fold, or_default, split_list
from sitecat.operators.pay import stated_pay
from sitecat.sources.storage import materialize

NUM_FOLDS = 5
# Pay periods per year. These only affect offers whose own pay period has too few salaries to train on.
PERIODS_PER_YEAR = {"HOUR": 1700, "MONTH": 12, "YEAR": 1}

# Columns that define a segment of similar offers, most important first. The longest prefix with enough salaries is used.
_SEGMENT_COLUMNS = ("salary_period", "category", "contract_type")
_MIN_SALARIES = 3
# Log pay is binned at this resolution so that computing medians uses bounded memory for any number of offers.
_BINS_PER_UNIT = 200
_MAX_DEVIATION = 0.3
_SMOOTHING = 5.0


def estimate_pay(offers: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the ``stated_pay`` and ``estimated_pay`` of each distinct offer with a known pay period."""
    features = materialize(_build_features(offers, sites), "offers")
    with_medians = skew_safe_join(
        features,
        materialize(_compute_median_pay(features), "typical-pay"),
        _SEGMENT_COLUMNS,
    )
    median_log_pay = F.try_element_at("typical", "fold")
    pay = F.exp(median_log_pay + or_default("adjustment", 0.0) - F.col("log_periods"))
    estimate = clamp(pay, sys.float_info.min, sys.float_info.max).alias("estimated_pay")
    return with_medians.join(
        _compute_pay_adjustments(with_medians), "id", "left"
    ).select("id", "salary_period", "stated_pay", estimate)


def error_metrics() -> list[Column]:
    """Return aggregate expressions for the number of offers with a stated pay and their median relative error."""
    relative_error = F.abs(F.col("estimated_pay") - F.col("stated_pay")) / F.col(
        "stated_pay"
    )
    return [
        F.count("stated_pay").alias("stated"),
        F.percentile_approx(relative_error, 0.5).alias("median_error"),
    ]


def _build_features(offers: DataFrame, sites: DataFrame) -> DataFrame:
    period = F.col("salary_period")
    log_periods = F.coalesce(
        *[F.when(period == name, math.log(n)) for name, n in PERIODS_PER_YEAR.items()]
    )
    distinct_offers = (
        offers.filter(period.isin(*PERIODS_PER_YEAR))
        .select(
            "id",
            "facility_id",
            "skill",
            *_SEGMENT_COLUMNS,
            stated_pay().alias("stated_pay"),
        )
        .distinct()
    )
    cities = sites.select(F.col("id").alias("facility_id"), "address_city")
    return skew_safe_join(distinct_offers, cities, "facility_id").select(
        "id",
        "stated_pay",
        period,
        *[
            fold(F.col(name)).alias(name)
            for name in ("category", "contract_type", "address_city")
        ],
        F.array_distinct(split_list(F.lower("skill"))).alias("skills"),
        F.when(F.col("stated_pay").isNull(), NUM_FOLDS)
        .otherwise(F.pmod(F.hash("id"), F.lit(NUM_FOLDS)))
        .alias("fold"),
        log_periods.alias("log_periods"),
        (F.ln("stated_pay") + log_periods).alias("log_yearly"),
    )


def _explode_training_folds(df: DataFrame) -> DataFrame:
    """Replicate each row for every ``model`` that trains on it, which is all but the model of its own fold."""
    model_ids = F.explode(F.sequence(F.lit(0), F.lit(NUM_FOLDS)))
    return df.withColumn("model", model_ids).filter(F.col("model") != F.col("fold"))


def _explode_segment_levels(df: DataFrame) -> DataFrame:
    """Replicate each row for every segment (``kind``) it is in, from all offers at ``depth`` 0 to the most specific."""
    segment_keys = [
        F.concat_ws(" ", F.lit("offer"), *_SEGMENT_COLUMNS[:depth])
        for depth in range(len(_SEGMENT_COLUMNS) + 1)
    ]
    return df.select("*", F.posexplode(F.array(*segment_keys)).alias("depth", "kind"))


def _compute_median_pay(offers: DataFrame) -> DataFrame:
    """Return one row per segment, with a ``typical`` map from each model to its median log yearly pay."""
    pay_bin = F.floor(F.col("log_yearly") * _BINS_PER_UNIT + 0.5).alias("bin")
    histogram = (
        offers.dropna(subset="log_yearly")
        .groupBy("fold", *_SEGMENT_COLUMNS, pay_bin)
        .count()
    )
    medians = (
        _explode_segment_levels(_explode_training_folds(histogram))
        .groupBy("model", "depth", "kind")
        .agg(
            F.percentile("bin", 0.5, F.col("count")).alias("bin"),
            F.sum("count").alias("salaries"),
        )
        .filter((F.col("salaries") >= _MIN_SALARIES) | (F.col("depth") == 0))
    )
    return (
        _explode_segment_levels(offers.select(*_SEGMENT_COLUMNS).distinct())
        .join(medians, ["depth", "kind"])
        .groupBy(*_SEGMENT_COLUMNS, "model")
        .agg((F.max_by("bin", "depth") / _BINS_PER_UNIT).alias("median"))
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("model", "median"))).alias(
                "typical"
            )
        )
    )


def _compute_pay_adjustments(with_medians: DataFrame) -> DataFrame:
    """Compute each offer's adjustment to the segment median: its city effect plus the mean of its skill effects."""
    skills = F.transform(
        "skills",
        lambda skill: make_struct(
            trait="skill", value=skill, share=1 / F.size("skills")
        ),
    )
    city = make_struct(trait="city", value=F.col("address_city"), share=1.0)
    features = with_medians.select(
        "id", "fold", "log_yearly", "typical", F.inline(F.concat(skills, F.array(city)))
    )
    residual = F.col("log_yearly") - F.try_element_at("typical", "model")
    clipped_residual = clamp(residual, -_MAX_DEVIATION, _MAX_DEVIATION)
    share = F.col("share")
    effects = (
        _explode_training_folds(features.dropna(subset="log_yearly"))
        .groupBy(F.col("model").alias("fold"), "trait", "value")
        .agg(
            (
                deterministic_sum(clipped_residual * share)
                / (deterministic_sum(share * share) + _SMOOTHING)
            ).alias("effect")
        )
    )
    adjustment = deterministic_sum(F.col("effect") * share).alias("adjustment")
    return (
        skew_safe_join(features, effects, ["fold", "trait", "value"], "inner")
        .groupBy("id")
        .agg(adjustment)
    )
