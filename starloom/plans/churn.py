"""Churn-risk scoring: which active listeners will cancel after a cutoff date.

Features are per-user aggregates of the log rows before the cutoff only;
the label is a cancellation confirmation at or after it. A logistic
regression (Spark MLlib, trained on the cluster) learns from the users
outside the holdout (``user_id % 5 != 0``) and scores everyone, so holdout
scores come from a model that never saw their labels.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.plays import log_actions
from starloom.session import materialize

log = logging.getLogger(__name__)

CANCEL_PAGE = "Cancellation Confirmation"
DEFAULT_CUTOFF = dt.datetime(2018, 12, 15, tzinfo=dt.timezone.utc)
# Pages whose per-user share of actions feeds the model.
SIGNAL_PAGES = [
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Downgrade", "Submit Downgrade", "Upgrade", "Submit Upgrade", "Error", "Help", "Settings",
    "Logout", "Home", "About", "Cancel",
]


@dataclass
class ChurnResult:
    scores: DataFrame
    holdout_auc: float | None


def _labelled_features(actions: DataFrame, cutoff_ms: int) -> DataFrame:
    """One row per user active and not cancelled before the cutoff: user_id, label and the features f_*.

    Features come from rows before the cutoff, the label from those after it. Rows are
    first summed per user, session and day, so the distinct counts see few of them.
    """
    early = F.col("ts") < cutoff_ms
    visits = actions.groupBy("user_id", "session_id", F.to_date("event_time").alias("day"), early.alias("early")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.min("registration").alias("registration"),
        F.count_if(F.col("level") == "paid").alias("paid"), F.count("level").alias("levels"),
        F.count_if(F.col("page") == CANCEL_PAGE).alias("cancelled"),
        *[F.count_if(F.col("page") == p).alias(f"page_{i}") for i, p in enumerate(SIGNAL_PAGES)],
    )

    def before(column: str) -> Column:
        return F.when(F.col("early"), F.col(column))

    rows, first = F.sum(before("rows")), F.min(before("first"))
    pages = [F.sum(before(f"page_{i}")) for i in range(len(SIGNAL_PAGES))]
    days = 86_400_000.0
    users = visits.groupBy("user_id").agg(
        F.sum(before("cancelled")).alias("_cancelled_before"),
        (F.sum(F.when(~F.col("early"), F.col("cancelled"))) > 0).alias("_cancelled_after"),
        F.log1p(rows).alias("f_rows"),
        F.log1p(F.count_distinct(before("session_id"))).alias("f_sessions"),
        F.log1p(F.count_distinct(before("day"))).alias("f_days"),
        ((F.lit(cutoff_ms) - F.max(before("last"))) / days).alias("f_recency"),
        ((F.lit(cutoff_ms) - first) / days).alias("f_span"),
        ((F.lit(cutoff_ms) - F.coalesce(F.min(before("registration")), first)) / days).alias("f_tenure"),
        F.try_divide(F.sum(before("paid")), F.sum(before("levels"))).alias("f_paid"),
        (pages[SIGNAL_PAGES.index("Cancel")] > 0).cast("double").alias("f_cancel_page"),
        *[(count / rows).alias(f"f_{i}") for i, count in enumerate(pages)],
    )
    label = F.coalesce("_cancelled_after", F.lit(False)).cast("int")
    return users.where("_cancelled_before = 0").withColumn("label", label).drop("_cancelled_before", "_cancelled_after")


def churn_risk(raw_log: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, holdout_mod: int = 5) -> ChurnResult:
    """Score each active listener's risk of cancelling after ``cutoff``."""
    cutoff_ms = int(cutoff.timestamp() * 1000)
    actions = log_actions(raw_log).where(F.col("user_id").isNotNull())
    # One row per user: small, and read by every training iteration, so keep it cached.
    data = _labelled_features(actions, cutoff_ms).fillna(0.0).persist()
    feature_cols = [c for c in data.columns if c.startswith("f_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feature_cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05,
                           elasticNetParam=0.0, maxIter=100, standardization=False),
    ])
    is_holdout = (F.col("user_id") % holdout_mod) == 0
    train = data.where(~is_holdout)
    scored = pipeline.fit(train).transform(data)
    scores = scored.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("churn_score"),
        is_holdout.alias("_holdout"),
    )
    holdout = scores.where("_holdout").select("label", F.col("churn_score").alias("rawPrediction"))
    labels = {r["label"] for r in holdout.select("label").distinct().collect()}
    auc = None
    if labels == {0, 1}:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
            holdout.withColumn("label", F.col("label").cast("double"))
        )
    log.info("churn model holdout AUC: %s", "n/a (one label only)" if auc is None else f"{auc:.3f}")
    scores = materialize(scores.drop("_holdout"))
    data.unpersist()
    return ChurnResult(scores, auc)


def churn_risk_model(raw_log: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per-user churn scores (the holdout AUC is available from :func:`churn_risk`)."""
    return churn_risk(raw_log, cutoff).scores
