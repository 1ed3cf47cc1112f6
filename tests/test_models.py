import numpy as np
import pytest
from pyspark.sql.functions import col, when

from docketry import Inputs
from docketry.catalog import discover_queries
from docketry.models import classifiers, queries
from docketry.reports.settlements import compute_majority_labels
from tests.builders import document, make_input_df, values, write_inputs
from tests.comparison import run_reference_sql


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_label_is_majority_vote_of_deduplicated_codings(spark):
    votes = [
        ("tie", "a", True),
        ("tie", "a", True),
        ("tie", "b", False),
        ("unsure", "a", None),
    ]
    votes += [
        ("yes", "a", True),
        ("yes", "b", True),
        ("yes", "c", False),
        (None, "a", True),
    ]
    codings = [dict(zip(("ucid", "coder", "settled"), vote)) for vote in votes]
    labels_df = compute_majority_labels(
        make_input_df(spark, "settlement_codings", codings)
    )
    assert values(labels_df) == [("tie", None), ("yes", True)]


def test_settlement_classifier_predicts_holdout_year_without_label_leakage(
    spark, folder
):
    scored_pdf = (
        queries.settlement_classifier(spark, folder)
        .toPandas()
        .set_index("ucid")
        .sort_index()
    )
    train, test = (
        scored_pdf[scored_pdf.split_name == name] for name in ("train", "test")
    )
    test_labels = test.coded_settled.astype(bool)
    assert area_under_curve(test_labels, test.probability) >= 0.8
    base_rate = train.coded_settled.astype(bool).mean()
    assert ((test.probability - test_labels) ** 2).mean() < (
        (base_rate - test_labels) ** 2
    ).mean()

    inputs = Inputs(spark, folder)
    flipped_label = col("settled") != col("ucid").isin(list(test.index))
    codings_df = inputs["settlement_codings"].withColumn("settled", flipped_label)
    rescored_df = classifiers.predict_settlement(inputs["case_documents"], codings_df)
    assert [p for _, p in values(rescored_df, "ucid", "probability")] == pytest.approx(
        list(scored_pdf.probability), abs=1e-6
    )


def test_closure_model_matches_reference_labels_and_meets_auc_threshold(spark, folder):
    scored_df = queries.first_year_closure_model(spark, folder)
    assert values(scored_df, "ucid", "ended_in_year") == run_reference_sql(
        folder,
        """-- uses: current_cases
        SELECT ucid, CASE WHEN download_timestamp::DATE - filing_date >= 365
            THEN is_closed AND duration_days <= 365 END
        FROM current_cases WHERE in_pathways ORDER BY ucid""",
    )
    test = scored_df.where("split_name = 'test'").toPandas()
    assert area_under_curve(test.ended_in_year, test.probability) >= 0.57


def test_closure_model_meets_higher_auc_threshold_on_larger_dataset(spark, data_dir):
    scored_pdf = queries.first_year_closure_model(
        spark, str(data_dir / "sf0.1")
    ).toPandas()
    train, test = (
        scored_pdf[scored_pdf.split_name == name] for name in ("train", "test")
    )
    assert min(len(train), len(test)) >= 2_000
    assert area_under_curve(test.ended_in_year.astype(bool), test.probability) >= 0.65


def test_closure_model_learns_statute_seen_in_one_training_case(spark):
    common_cases = [document(f"usual {n}", cause="common") for n in range(30)]
    rare_fields = {"cause": "99:1 rare", "terminating_date": None}
    holdout_cases = [
        document(c, cause=c, filing_date="2017-01-01")
        for c in (rare_fields["cause"], "unseen")
    ]
    documents_df = make_input_df(
        spark,
        "case_documents",
        [*common_cases, document("once", **rare_fields), *holdout_cases],
    )
    probabilities = dict(
        values(classifiers.predict_closure(documents_df), "ucid", "probability")
    )
    assert probabilities[rare_fields["cause"]] < probabilities["unseen"]


def test_suit_code_model_predicts_holdout_cases_without_label_leakage(spark, folder):
    cases_pdf = queries.suit_code_imputation(spark, folder).toPandas()
    train, test = (
        cases_pdf[cases_pdf.split_name == name] for name in ("train", "test")
    )
    assert cases_pdf.predicted_code.isin(train.nature_suit_code).all()
    assert (test.predicted_code == test.nature_suit_code).mean() >= 0.6

    is_test = col("ucid").isin(list(test.ucid))
    masked_suit = when(is_test, "999").otherwise(col("nature_suit"))
    documents_df = Inputs(spark, folder)["case_documents"].withColumn(
        "nature_suit", masked_suit
    )
    rescored_df = classifiers.predict_suit_codes(documents_df)
    assert values(rescored_df, "ucid", "predicted_code") == sorted(
        zip(cases_pdf.ucid, cases_pdf.predicted_code)
    )


def test_cases_are_assigned_to_nearest_centroid(spark, folder):
    cases_pdf = queries.case_profile_clusters(spark, folder).toPandas()
    log_features = np.log1p(
        cases_pdf[
            ["duration_days", "num_entries", "num_parties", "num_judges"]
        ].to_numpy()
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(cases_pdf.cluster_id) == set(range(6))
    centroids = np.array(
        [scaled_features[cases_pdf.cluster_id == n].mean(axis=0) for n in range(6)]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(cases_pdf.squared_distance) == pytest.approx(
        distances[cases_pdf.index, cases_pdf.cluster_id]
    )
    assert (distances.argmin(axis=1) == cases_pdf.cluster_id).mean() >= 0.95
    assert cases_pdf.squared_distance.mean() <= 2.4


def test_duration_effects_match_dense_ridge_regression(spark, folder):
    cases = run_reference_sql(
        folder,
        """-- uses: current_cases, assigned_judges
        SELECT sjid, nature_suit_code::VARCHAR, ln(1 + duration_days)
        FROM current_cases JOIN assigned_judges USING (ucid)
        WHERE in_settlement AND sjid IS NOT NULL
            AND nature_suit_code IS NOT NULL AND duration_days IS NOT NULL""",
    )
    terms = [{("judge", judge), ("suit", code)} for judge, code, _ in cases]
    effects = sorted(set.union(*terms))
    design_matrix = np.array(
        [[effect in case_terms for effect in effects] for case_terms in terms], float
    )
    log_durations = np.array([case[2] for case in cases])
    regularized_gram = design_matrix.T @ design_matrix + 10 * np.eye(len(effects))
    factors = np.exp(
        np.linalg.solve(
            regularized_gram, design_matrix.T @ (log_durations - log_durations.mean())
        )
    )
    assert values(queries.judge_duration_effects(spark, folder)) == [
        (*effect, count, pytest.approx(factor, rel=1e-9))
        for effect, count, factor in zip(effects, design_matrix.sum(axis=0), factors)
    ]


@pytest.mark.parametrize("model", discover_queries(queries).values())
def test_models_return_non_null_results_for_edge_case_rows(spark, awkward_dir, model):
    results_pdf = model(spark, awkward_dir).toPandas()
    assert len(results_pdf) > 0
    assert results_pdf.iloc[:, -1].notna().all()


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (queries.settlement_classifier, [("A", "uncoded", None, 0.5)]),
        (queries.first_year_closure_model, [("A", "test", True, 0.5)]),
        (queries.suit_code_imputation, [("A", "test", 440, None)]),
        (queries.case_profile_clusters, [("A", 1, 2, 0, 0, 0, 0.0)]),
        (queries.judge_duration_effects, []),
    ],
)
def test_models_handle_insufficient_training_data(spark, tmp_path, model, expected):
    case = document("A", filing_date="2017-01-01", terminating_date="2017-01-02")
    assert (
        values(model(spark, write_inputs(tmp_path, case_documents=[case]))) == expected
    )
