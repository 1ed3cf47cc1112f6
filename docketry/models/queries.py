"""Entry points that fit and apply each model on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from docketry.models import classifiers
from docketry.models.effects import estimate_duration_effects
from docketry.models.profiles import cluster_cases
from docketry.operators.case_index import get_current_cases, build_index_rows
from docketry.operators.cohorts import SETTLEMENT
from docketry.sources.inputs import Inputs


def settlement_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each settlement-cohort case settled, from hand-coded labels."""
    inputs = Inputs(spark, folder)
    documents = inputs["case_documents"]
    codings = inputs["settlement_codings"]
    return classifiers.predict_settlement(documents, codings)


def first_year_closure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each pathways-cohort case closes within a year of filing."""
    return classifiers.predict_closure(Inputs(spark, folder)["case_documents"])


def suit_code_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a suit code for every civil case, including those that lack one."""
    return classifiers.predict_suit_codes(Inputs(spark, folder)["case_documents"])


def case_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the settlement-cohort cases into six profiles."""
    inputs = Inputs(spark, folder)
    return cluster_cases(_load_settlement_cases(inputs), inputs["judge_mentions"])


def judge_duration_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of each judge and suit code on case duration in the settlement cohort."""
    inputs = Inputs(spark, folder)
    return estimate_duration_effects(
        _load_settlement_cases(inputs), inputs["judge_mentions"]
    )


def _load_settlement_cases(inputs: Inputs) -> DataFrame:
    return get_current_cases(build_index_rows(inputs["case_documents"]), SETTLEMENT)
