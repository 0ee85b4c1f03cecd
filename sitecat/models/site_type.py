"""A naive Bayes classifier that predicts a site's type from the words in its name and its specializations.

The model is a table of counts. Subtracting a site's own contribution gives exactly the model trained
without it, so every labelled site gets a leave-one-out prediction at the cost of a single fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.functions.columns import make_struct
from sitecat.functions.numbers import deterministic_sum
from sitecat.functions.text import repair_text, split_list, fold_case_and_accents
from sitecat.sources.storage import materialize

# Pseudo-count of sites that shrinks each word's class distribution towards the prior, down-weighting rare words.
SMOOTHING = 20.0

# Sentinel token added to every site, so its counts are the class sizes.
_PRIOR_TOKEN = ""


def _words() -> Column:
    name_words = F.regexp_extract_all(
        fold_case_and_accents(repair_text(F.col("name"))), F.lit("[a-z]{2,}"), 0
    )
    specializations = split_list(
        fold_case_and_accents(repair_text(F.col("specialization")))
    )
    specialization_tokens = F.transform(
        specializations, lambda item: F.concat(F.lit("offers "), item)
    )
    return F.array_distinct(
        F.concat(F.lit([_PRIOR_TOKEN]), name_words, specialization_tokens)
    )


def _compute_word_evidence(words: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each word's ``labels``, with its contribution to each label's log-probability in three variants.

    ``if_own`` holds out one site with this label, ``if_other`` one with another label, and ``if_none`` no site.
    """
    is_labelled = F.col("facility_type").isNotNull()
    label = F.col("facility_type").alias("label")
    class_sizes = (
        sites.filter(is_labelled).groupBy(label).agg(F.count("*").alias("size"))
    )
    counts = skew_safe_join(
        words.filter(is_labelled).groupBy("word", label).count(), class_sizes, "label"
    )

    def log_weight(held_out_in_class: int, held_out_total: int) -> Column:
        count = F.col("count") - held_out_in_class
        prior = F.try_divide(
            F.col("size") - held_out_in_class, F.col("total") - held_out_total
        )
        contribution = F.when(F.col("word") == _PRIOR_TOKEN, F.ln(prior)).otherwise(
            F.log1p(count / (SMOOTHING * prior))
        )
        return F.when(count > 0, contribution)

    label_weights = make_struct(
        label=F.col("label"),
        if_own=log_weight(1, 1),
        if_other=log_weight(0, 1),
        if_none=log_weight(0, 0),
    )
    with_total = counts.withColumn("total", class_sizes.agg(F.sum("size")).scalar())
    return with_total.groupBy("word").agg(F.collect_list(label_weights).alias("labels"))


def predict_types(sites: DataFrame) -> DataFrame:
    """Return each site's ``predicted_type`` and its probability as ``confidence``; null without training data."""
    sites = materialize(
        repartition_by_keys(sites, "id").select(
            "id", "facility_type", _words().alias("words")
        ),
        "words",
    )
    words = sites.select("id", "facility_type", F.explode("words").alias("word"))
    true_label = F.col("facility_type")
    weight = F.when(true_label.isNull(), F.col("if_none")).when(
        true_label == F.col("label"), F.col("if_own")
    )
    evidence = materialize(_compute_word_evidence(words, sites), "evidence")
    # Every site has the prior token, so fetch its single evidence row with a scalar subquery instead of a join.
    is_prior = F.col("word") == _PRIOR_TOKEN
    priors = sites.select(
        "id",
        true_label,
        evidence.filter(is_prior).select("labels").scalar().alias("labels"),
    )
    scores = (
        skew_safe_join(words.filter(~is_prior), evidence, "word")
        .drop("word")
        .unionByName(priors)
        .select("id", true_label, F.inline_outer("labels"))
        .groupBy("id", "label")
        .agg(deterministic_sum(weight.otherwise(F.col("if_other"))).alias("score"))
        .dropna(subset="score")
    )
    ranked = scores.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("score", "label")), False).alias("ranked")
    )
    best = F.col("ranked")[0]
    softmax_denominator = F.aggregate(
        "ranked", F.lit(0.0), lambda acc, x: acc + F.exp(x["score"] - best["score"])
    )
    predictions = ranked.select(
        "id",
        best["label"].alias("predicted_type"),
        (1 / softmax_denominator).alias("confidence"),
    )
    return sites.select("id", "facility_type").join(predictions, "id", "left")


def accuracy_metrics() -> list[Column]:
    """Return aggregate expressions for the number of labelled sites and the prediction accuracy on them."""
    num_labelled = F.count("facility_type")
    num_correct = F.count_if(F.col("facility_type") == F.col("predicted_type"))
    return [
        num_labelled.alias("labelled"),
        F.try_divide(num_correct, num_labelled).alias("accuracy"),
    ]
