"""Pay statistics for job offers. Amounts are only compared within the same pay period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.ordering import exact_medians
from sitecat.functions.numbers import positive_or_null
from sitecat.functions.text import split_list
from sitecat.sources.storage import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Accuracy for percentile_approx: the rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1_000


def stated_pay() -> Column:
    """Return an offer's minimum salary if it is a valid positive amount, otherwise null."""
    return positive_or_null(F.col("salary_min"))


def compute_pay_quantiles(offers: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the stated pay per category, contract type and pay period."""
    group_cols = ("category", "contract_type", "salary_period")
    approx_quantiles = F.percentile_approx(
        "salary_min", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        offers.filter(stated_pay().isNotNull())
        .select("id", *group_cols, "salary_min")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("offers"),
            *[approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def aggregate_pay_by_skill(published: DataFrame) -> DataFrame:
    """Compute offer and site counts and the min, exact median and max pay per skill, category and pay period."""
    offer_skills = (
        published.select(
            "id",
            "facility_id",
            "skill",
            "category",
            "salary_period",
            stated_pay().alias("pay"),
        )
        .distinct()
        .withColumn("skill", F.explode(F.array_distinct(split_list(F.col("skill")))))
        .select(
            F.struct("skill", "category", "salary_period").alias("kind"),
            "facility_id",
            "pay",
        )
    )
    offer_skills = materialize(offer_skills, "demands")
    totals = offer_skills.groupBy("kind").agg(
        F.count("*").alias("offers"),
        F.count_distinct("facility_id").alias("sites"),
        F.count("pay").alias("priced"),
        F.min("pay").alias("lowest_pay"),
        F.max("pay").alias("highest_pay"),
    )
    medians = exact_medians(
        offer_skills, "kind", "pay", offer_skills.count()
    ).withColumnRenamed("median", "median_pay")
    return totals.join(medians, "kind", "left").select(
        "kind.*", "offers", "sites", "priced", "lowest_pay", "median_pay", "highest_pay"
    )
