"""Classifiers for company inactivity risk, size class and activity division.

Each job trains on the labelled companies that are not ``held_out``, then scores every company.
The output includes both label and prediction, so the held-out rows can be used for evaluation.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import division, is_active, is_head_office
from firmatlas.functions.lookups import value_at
from firmatlas.functions.text import words
from firmatlas.models.regression import with_margins
from firmatlas.models.traits import (
    build_company_features,
    build_establishment_features,
    held_out,
)
from firmatlas.operators.joins import join_skewed
from firmatlas.plans import presets
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import REPORTED_SIZES
from firmatlas.workspace import ScratchSpace, materialize

# Additive smoothing: pseudo-counts per word, distributed across divisions like the overall word
# counts, so that rare words have little influence.
WORD_SMOOTHING = 20


def inactivity_risk_model(
    spark: SparkSession, source_dir: str, as_of: date = presets.SNAPSHOT_DATE
) -> DataFrame:
    """Predict the probability (``risk``) that each company's head office is inactive.

    Trains a logistic regression on age, activity, state, contacts, capital, size and legal form.
    Status is used only for the label, so the risk can also rank active prospects.
    """
    registry = Registry(spark, source_dir)
    offices = registry.establishments.filter(
        is_head_office() & F.isnotnull("situacao_cadastral")
    )
    labelled_df = build_establishment_features(
        offices, as_of, (~F.bool_or(is_active())).alias("inactive")
    )
    companies = labelled_df.join(
        build_company_features(registry.companies), "cnpj_basico", "left"
    )
    scored_df = _fit_and_score(companies, "inactive", classes=2)
    risk = 1 / (1 + F.exp(F.col("margins")[0] - F.col("margins")[1]))
    return scored_df.select("cnpj_basico", "held_out", "inactive", risk.alias("risk"))


def company_size_model(
    spark: SparkSession, source_dir: str, as_of: date = presets.SNAPSHOT_DATE
) -> DataFrame:
    """Predict each company's size class, so size filters can include those with no reported size.

    Trains a logistic regression on capital, legal form, activity, age and branches.
    """
    registry = Registry(spark, source_dir)
    branches = build_establishment_features(registry.establishments, as_of)
    companies = build_company_features(registry.companies).join(
        branches, "cnpj_basico", "left"
    )
    best_index = F.array_position("margins", F.array_max("margins")) - 1
    return _fit_and_score(companies, "size", classes=len(REPORTED_SIZES)).select(
        "cnpj_basico",
        "held_out",
        value_at(REPORTED_SIZES, "size").alias("porte"),
        value_at(REPORTED_SIZES, best_index).alias("predicted"),
    )


def activity_from_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each company's activity division from the words in its legal and trade names.

    A naive Bayes model makes companies with a missing or unknown activity code targetable. Its
    vocabulary is uncapped, so the weights are kept in a table and joined to the name tokens.
    """
    registry = Registry(spark, source_dir)
    companies = materialize(_label_companies(registry))
    train_df = companies.filter(~F.col("held_out") & F.isnotnull("division"))
    # Most frequent class first. Division codes have two characters, so collecting them is cheap.
    class_counts_df = (
        train_df.groupBy("division").count().orderBy(F.desc("count"), "division")
    )
    class_counts = dict(class_counts_df.collect())
    if not class_counts:
        return companies.withColumn("predicted", F.lit(None).cast("string"))

    with ScratchSpace(spark) as scratch:
        tokens_df = scratch.table(_tokenize_names(registry))
        weights_df = _compute_word_weights(
            tokens_df, train_df, list(class_counts), scratch
        )
        log_priors = map(math.log, class_counts.values())
        scores = (
            F.sum(F.col("weights")[i]) + log_prior
            for i, log_prior in enumerate(log_priors)
        )
        scored = join_skewed(
            tokens_df, weights_df, "word", salt_by="cnpj_basico"
        ).groupBy("cnpj_basico")
        scored = scored.agg(F.array(*scores).alias("scores"))
        best_index = (F.array_position("scores", F.array_max("scores")) - 1).alias(
            "best"
        )
        predictions_df = materialize(scored.select("cnpj_basico", best_index))
    predicted = value_at(list(class_counts), F.zeroifnull("best")).alias("predicted")
    return companies.join(predictions_df, "cnpj_basico", "left").select(
        *companies.columns, predicted
    )


def _fit_and_score(companies: DataFrame, label: str, classes: int) -> DataFrame:
    """Add ``held_out`` and class ``margins``, using all non-key, non-label columns as features."""
    features = companies.drop("cnpj_basico", label).columns
    train_label = F.when(~F.col("held_out"), F.col(label))
    return with_margins(
        companies.withColumn("held_out", held_out()), features, train_label, classes
    )


def _label_companies(registry: Registry) -> DataFrame:
    """Return the ``held_out`` flag and ``division`` label for each company with a head office."""
    join_key = "cnae_fiscal_principal"
    lookup_df = registry.activities.select("codigo", division("codigo")).toDF(
        join_key, "division"
    )
    offices = registry.establishments.filter(is_head_office())
    offices = join_skewed(offices, lookup_df.distinct(), join_key, "left")
    return offices.groupBy("cnpj_basico").agg(
        held_out().alias("held_out"), F.min("division").alias("division")
    )


def _tokenize_names(registry: Registry) -> DataFrame:
    """Return one row per company and distinct ``word`` in its legal and trade names."""
    legal_names_df = registry.companies.select(
        "cnpj_basico", F.col("razao_social").alias("name")
    )
    names_df = legal_names_df.union(
        registry.establishments.select("cnpj_basico", "nome_fantasia")
    )
    return names_df.select(
        "cnpj_basico", F.explode(words("name")).alias("word")
    ).distinct()


def _compute_word_weights(
    tokens_df: DataFrame,
    train_df: DataFrame,
    divisions: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return smoothed, log-scale ``weights`` per division for each ``word`` in the training set."""
    labelled_df = join_skewed(tokens_df, train_df, "cnpj_basico", salt_by="word")
    division_counts = F.array(
        *(F.count_if(F.col("division") == code) for code in divisions)
    )
    counts_df = scratch.table(
        labelled_df.groupBy("word").agg(division_counts.alias("counts"))
    )
    count_cols = [F.col("counts")[i] for i in range(len(divisions))]
    totals = [total or 1 for total in counts_df.agg(*map(F.sum, count_cols)).first()]
    scaled_counts = (
        count * (sum(totals) / total) for count, total in zip(count_cols, totals)
    )
    weights = F.array(*(F.log(count + WORD_SMOOTHING) for count in scaled_counts))
    return counts_df.select("word", weights.alias("weights"))
