"""Predict which users to poll again, since attendance has no incremental cursor and each fetch costs a request."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.ids import with_numeric_ids
from playlog.models.facts import visits
from playlog.operators.grouping import aggregate
from playlog.predictions.results import IS_HOLDOUT_USER, Prediction
from playlog.session import create_literal_df
from playlog.sources.users import extract_attendance_rows, get_latest_responses
from playlog.storage.scratch import materialize, materialize_measured

FEATURES = {
    "has_marks": "int(marks > 0)",
    "log_marks": "log1p(marks)",
    "log_marks_squared": "pow(log1p(marks), 2)",
    "has_hometown": "int(coalesce(hometown, '') <> '')",
    "has_bio": "int(coalesce(bio, '') <> '')",
}


def _change_labels(stored_visits: DataFrame, responses: DataFrame) -> DataFrame:
    """Label each user who has a valid response by whether their fetched shows differ from the stored ones."""
    latest_responses = materialize(get_latest_responses(responses, ["showid"]))
    combined_visits = stored_visits.union(
        extract_attendance_rows(latest_responses).select("uid", "showid")
    )
    unmatched_visits = aggregate(
        combined_visits, ["uid", "show_id"], sides="count(*)"
    ).filter("sides = 1")
    diff_counts = aggregate(unmatched_visits, ["uid"], differences="count(*)")
    return latest_responses.join(diff_counts, "uid", "left").selectExpr(
        "uid", "differences IS NOT NULL AS changed"
    )


def predict_attendance_change(
    raw_users: DataFrame, attendance: DataFrame, responses: DataFrame
) -> Prediction:
    """Predict the probability that refetching a user finds a change, using logistic regression on stored data.

    Every fifth uid is held out of training. The quality metric is ROC AUC on that holdout set.
    """
    stored_visits = visits(attendance)
    user_features = (
        with_numeric_ids(raw_users, "uid")
        .join(aggregate(stored_visits, ["uid"], marks="count(*)"), "uid", "left")
        .join(_change_labels(stored_visits, responses), "uid", "left")
        .fillna({"marks": 0})
        .selectExpr(
            "uid",
            f"{IS_HOLDOUT_USER} AS is_holdout",
            "changed",
            "double(changed) AS label",
            *[f"{expr} AS {name}" for name, expr in FEATURES.items()],
        )
    )
    users, metrics = materialize_measured(
        user_features,
        training_rate="avg(if(is_holdout, NULL, label))",
        holdout_rate="avg(if(is_holdout, label, NULL))",
        cases="count_if(is_holdout AND changed IS NOT NULL)",
    )

    def has_both_classes(positive_rate: float | None) -> bool:
        return positive_rate not in (None, 0, 1)

    if has_both_classes(metrics["training_rate"]):
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        training = assembler.transform(
            users.filter("NOT is_holdout AND changed IS NOT NULL")
        )
        model = LogisticRegression(regParam=0.001, maxIter=15, tol=1e-4).fit(training)
        terms = " + ".join(
            f"{weight}D * {name}" for name, weight in zip(FEATURES, model.coefficients)
        )
        scored = users.selectExpr(
            "*", f"1 / (1 + exp(-({model.intercept}D + {terms}))) AS probability"
        )
    else:
        base_rate = metrics["training_rate"]
        scored = users.withColumn(
            "probability", F.lit(0.5 if base_rate is None else base_rate)
        )

    auc = None
    if has_both_classes(metrics["holdout_rate"]):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(scored.filter("is_holdout AND changed IS NOT NULL"))
    quality = create_literal_df(
        users.sparkSession,
        [(metrics["cases"], auc)],
        "cases BIGINT, area_under_roc DOUBLE",
    )
    return Prediction(
        scored.select("uid", "is_holdout", "changed", "probability"), quality
    )
