"""Case classifiers.

Each classifier represents a case as a set of text `tokens`, trains on the cases whose `split_name`
is `train` and scores all cases. The data is split by filing year, so the `test` rows measure
performance on later cases; neither their labels nor their tokens leak into training.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    exp,
    explode,
    expr,
    flatten,
    lit,
    unwrap_udt,
    zeroifnull,
)

from docketry.operators.case_index import with_case_features, get_current_cases
from docketry.operators.cohorts import PATHWAYS, SETTLEMENT, Scope
from docketry.operators.rows import repartition_if_small
from docketry.reports.settlements import compute_majority_labels
from docketry.sources.scratch import materialize

TEST_START_DATE = "DATE '2017-01-01'"

# Feature hashing dimensions. Hashing bounds the model size without dropping any token.
# Naive Bayes stores a weight per feature and suit code, so it uses fewer features.
_REGRESSION_FEATURES = 1 << 18
_BAYES_FEATURES = 1 << 15

_NUM_CLOSING_ENTRIES = 3


def predict_settlement(
    documents: DataFrame, codings: DataFrame, scope: Scope = SETTLEMENT
) -> DataFrame:
    """Predict the `probability` that each case settled, training on hand-coded labels.

    The model uses bigrams from the whole docket. Bigrams from the last entries are also added as
    separate features, since those entries record the outcome of the case.
    """
    texts_sql = "docket.docket_text"
    closing_texts_sql = f"slice(reverse({texts_sql}), 1, {_NUM_CLOSING_ENTRIES})"
    tokens = _build_feature_tokens(
        _extract_bigrams(texts_sql, "docket"),
        _extract_bigrams(closing_texts_sql, "closing"),
        suit="nature_suit_code",
        jury="jury_demand",
        pro_se="has_pro_se_party",
        entries=_log2_bucket_sql("num_entries"),
    )
    cases = (
        get_current_cases(
            with_case_features(repartition_if_small(documents)), scope, tokens=tokens
        )
        .join(compute_majority_labels(codings), "ucid", "left")
        .selectExpr(
            "ucid",
            _train_test_split_sql("coded_settled", "uncoded"),
            "coded_settled",
            "tokens",
        )
    )
    return _fit_predict_probabilities(
        materialize(cases), "coded_settled", prior_weight=10.0
    )


def predict_closure(
    documents: DataFrame, scope: Scope = PATHWAYS, horizon_days: int = 365
) -> DataFrame:
    """Predict the `probability` that each case closes within the horizon, from filing-time features.

    `ended_in_year` is set only for cases downloaded at least `horizon_days` after filing; including
    the early closures among more recent cases would bias the labels.
    """
    # Exclude the flags, the docket and the terminating date to avoid target leakage.
    tokens = _build_feature_tokens(
        court="lower(trim(court))",
        suit="nature_suit_code",
        cause="cause",
        jury="jury_demand",
        pro_se="has_pro_se_party",
        plaintiffs=_log2_bucket_sql("num_plaintiffs"),
        defendants=_log2_bucket_sql("num_defendants"),
    )
    has_label_sql = (
        f"datediff(date(download_timestamp), filing_date) >= {horizon_days}"
        " AND (NOT is_closed OR duration_days IS NOT NULL)"
    )
    label = expr(
        f"if({has_label_sql}, is_closed AND duration_days <= {horizon_days}, null)"
    )
    cases = (
        get_current_cases(with_case_features(documents), scope, tokens=tokens)
        .withColumn("ended_in_year", label)
        .selectExpr(
            "ucid",
            _train_test_split_sql("ended_in_year", "unknown"),
            "ended_in_year",
            "tokens",
        )
    )
    return _fit_predict_probabilities(
        materialize(cases), "ended_in_year", prior_weight=10.0
    )


def predict_suit_codes(documents: DataFrame) -> DataFrame:
    """Predict the most likely suit code for every civil case using naive Bayes.

    Cases without a code pass every exclusion list, so the predictions show which of them a cohort
    should probably exclude. The statute and the type of defendant are the strongest predictors.
    """
    defendants_sql = "filter(parties, party -> party.party_type = 'defendant').name"
    # The second word in the name of a company or public body indicates its industry.
    industry_sql = r"regexp_extract(lower(name), r'^\s*\S+\s+(\p{L}{3,})', 1)"
    tokens = _build_feature_tokens(
        expr(f"transform({defendants_sql}, name -> 'defendant=' || {industry_sql})"),
        cause="cause",
        # Adding the title and section gives the statute more weight and covers rare spellings.
        title="substring_index(cause, ':', 1)",
        section="substring_index(trim(cause), ' ', 1)",
        court="lower(trim(court))",
        jury="jury_demand",
        pro_se="has_pro_se_party",
        consolidated="lead_case_id IS NOT NULL",
    )
    cases = materialize(
        get_current_cases(
            with_case_features(documents), Scope(case_type="cv"), tokens=tokens
        ).selectExpr(
            "ucid",
            _train_test_split_sql("nature_suit_code", "missing"),
            "nature_suit_code",
            "tokens",
        )
    )
    train = cases.filter("split_name = 'train'")
    if train.isEmpty():
        return cases.selectExpr("* EXCEPT (tokens)", "bigint(null) AS predicted_code")
    indexer = StringIndexer(inputCol="nature_suit_code", outputCol="label").fit(train)
    model = NaiveBayes(smoothing=0.01).fit(
        _hash_features(indexer.transform(train), _BAYES_FEATURES)
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="code", labels=indexer.labels
    )
    return decoder.transform(
        model.transform(_hash_features(cases, _BAYES_FEATURES))
    ).selectExpr(
        "ucid", "split_name", "nature_suit_code", "bigint(code) AS predicted_code"
    )


def _fit_predict_probabilities(
    cases: DataFrame, label_col: str, prior_weight: float
) -> DataFrame:
    """Fit a logistic regression on the boolean `label_col` and replace `tokens` with `probability`.

    `prior_weight` is a fixed amount of L2 regularisation, so it limits overfitting on small
    training sets and has less effect as they grow.
    """
    output_cols = [name for name in cases.columns if name != "tokens"]
    train = cases.filter("split_name = 'train'").selectExpr(
        "tokens", f"double({label_col}) AS label"
    )
    num_rows, num_positives = train.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_rows):
        return cases.select(
            *output_cols, lit((num_positives + 1) / (num_rows + 2)).alias("probability")
        )
    regression = LogisticRegression(
        regParam=prior_weight / num_rows, standardization=False, maxIter=25, tol=1e-4
    )
    model = regression.fit(_hash_features(train, _REGRESSION_FEATURES))
    # Avoid `model.transform`, which would serialise the training summary and its session to the tasks.
    coefficients = model.coefficients.toArray()
    weights = {
        "feature": np.flatnonzero(coefficients),
        "weight": coefficients[coefficients != 0],
    }
    log_odds = model.intercept + zeroifnull(F.sum("weight"))
    return (
        _hash_features(cases, _REGRESSION_FEATURES)
        .select(
            *output_cols, explode(unwrap_udt("features")["indices"]).alias("feature")
        )
        .join(
            broadcast(cases.sparkSession.createDataFrame(pa.table(weights))),
            "feature",
            "left",
        )
        .groupBy(*output_cols)
        .agg((1 / (1 + exp(-log_odds))).alias("probability"))
    )


def _hash_features(cases: DataFrame, num_features: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(cases)


def _build_feature_tokens(*token_arrays: Column, **fields: str) -> Column:
    """Combine the token arrays, `<name>=<value>` per field and a constant token, deduplicated."""
    field_exprs = [
        f"concat('{name}=', coalesce(string({sql}), ''))"
        for name, sql in fields.items()
    ]
    field_tokens = expr(f"array('case', {', '.join(field_exprs)})")
    return array_distinct(
        array_compact(flatten(array_compact(array(field_tokens, *token_arrays))))
    )


def _extract_bigrams(texts_sql: str, prefix: str) -> Column:
    """Extract the word bigrams within each phrase of an array of texts as prefixed tokens."""
    text_sql = f"lower(array_join(array_distinct({texts_sql}), '.'))"
    bigrams_sql = rf"array_distinct(regexp_extract_all({text_sql}, r'(?=(\p{{L}}++ \p{{L}}++))\p{{L}}++'))"
    return expr(f"transform({bigrams_sql}, pair -> '{prefix}=' || pair)")


def _log2_bucket_sql(count_col: str) -> str:
    return f"int(log2(1 + {count_col}))"


def _train_test_split_sql(label_col: str, unlabelled_split: str) -> str:
    return f"""CASE
        WHEN {label_col} IS NULL THEN '{unlabelled_split}'
        WHEN filing_date < {TEST_START_DATE} THEN 'train'
        ELSE 'test'
    END AS split_name"""
