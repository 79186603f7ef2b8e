"""Closure propensity: which planned requests close on their plan day.

Training rows are the request lines of past plan days (one line per planned item, matched
against the whole closure history), labelled closed when a closure matched. The model is
Spark ML's distributed logistic regression over one-hot categorical features (portfolio,
request and demand type, team, owner, plan weekday) and numeric ones (case age and days to
the deadline on the plan day). The plan day's own lines are then scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrack.functions import day_lit

CATEGORICAL = ("portfolio", "request_type", "demand_type", "team", "owner", "weekday")
NUMERIC = ("age_days", "days_to_due")


def propensity_features(status: DataFrame) -> DataFrame:
    """Request lines with the model's feature columns and the ``label`` (1.0 when closed)."""
    age = F.datediff("plan_date", F.to_date("entered_at"))
    to_due = F.datediff(F.to_date("due_at"), "plan_date")
    out = status.where(F.col("plan_date").isNotNull()).select(
        "entry_id",
        "case_id",
        "plan_date",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL if c != "weekday"],
        F.dayofweek("plan_date").cast("string").alias("weekday"),
        F.coalesce(age, F.lit(0)).cast("double").alias("age_days"),
        F.coalesce(to_due, F.lit(0)).cast("double").alias("days_to_due"),
        F.when(F.col("closed_id").isNotNull(), 1.0).otherwise(0.0).alias("label"),
    )
    return out


def _pipeline() -> Pipeline:
    # One indexer over all categorical columns: a single pass to learn every vocabulary.
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.3, elasticNetParam=0.0, maxIter=50, tol=1e-5
    )
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_propensity(train: DataFrame, persist: bool = True):
    """Fit the feature pipeline and logistic regression on labelled feature rows.

    Fitting makes several passes (vocabularies, then optimiser iterations), so the rows are
    persisted once instead of recomputing their lineage (closure history and plan
    reconciliation) on every pass; pass ``persist=False`` when the caller already did.
    """
    if not persist:
        return _pipeline().fit(train)
    rows = train.persist()
    try:
        return _pipeline().fit(rows)
    finally:
        rows.unpersist()


def score_propensity(model, rows: DataFrame) -> DataFrame:
    """Closure probability of each feature row."""
    scored = model.transform(rows)
    return scored.select(
        "entry_id",
        "case_id",
        "portfolio",
        "owner",
        "plan_date",
        vector_to_array("probability")[1].alias("close_probability"),
        "label",
    )


def request_closure_propensity(status: DataFrame, plan_day: str | dt.date) -> DataFrame:
    """Train on request lines of plan days before ``plan_day``; score the ``plan_day`` lines.

    ``closed`` is the observed outcome of each scored line, kept beside its probability.
    """
    features = propensity_features(status)
    train = features.where(F.col("plan_date") < day_lit(plan_day))
    model = fit_propensity(train)
    today = features.where(F.col("plan_date") == day_lit(plan_day))
    return score_propensity(model, today).withColumnRenamed("label", "closed")
