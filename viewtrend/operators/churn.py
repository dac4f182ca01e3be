"""How likely a contract is to stop watching, learned from the log's own past.

The days of the history are cut twice.  For training, the last ``horizon`` days are taken as the
future: who watched before, and was silent in them?  For scoring, the same features are taken from
the whole history.  So no later row can reach a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrend.session import Scratch

FEATURES = ["silence", "active_days", "recent_days", "weight", "gap"]


def activity(views: DataFrame, start: dt.date, end: dt.date, horizon: int) -> DataFrame:
    """Features of every contract with a usable view from ``start`` to ``end``.

    Days since the last view, share of days watched (in all, and in the last ``horizon`` days),
    records, and the silence compared with the contract's usual pause.
    """
    days = views.where(F.col("log_day").between(F.lit(start), F.lit(end))).groupBy("Contract", "log_day")
    days = days.agg(F.count(F.lit(1)).alias("records"))
    silence = F.datediff(F.lit(end), F.max("log_day"))
    span = F.datediff(F.max("log_day"), F.min("log_day")) + 1
    recent = F.count_if(F.datediff(F.lit(end), "log_day") < horizon)
    length = (end - start).days + 1
    return days.groupBy("Contract").agg(
        F.log1p(silence).alias("silence"),
        (F.count(F.lit(1)) / length).alias("active_days"),
        (recent / horizon).alias("recent_days"),
        F.log1p(F.sum("records")).alias("weight"),
        F.log1p(silence * F.count(F.lit(1)) / span).alias("gap"),
    )


def churn_scores(views: DataFrame, start: dt.date, end: dt.date, horizon: int = 7) -> DataFrame:
    """Per contract that watched from ``start`` to ``end``: Contract and churn_score, from 0 to 1.

    The score is the estimated chance of no usable view in the ``horizon`` days after ``end``.
    ``views`` come from :func:`viewtrend.operators.viewing.usable_views`; later rows are not read.
    If nobody, or everybody, fell silent in the last part of the history, there is nothing to
    learn, and contracts are scored by the share of the history since their last view.
    """
    cut = end - dt.timedelta(days=horizon)
    if cut < start:
        raise ValueError(f"a history of more than {horizon} days is needed")
    scratch = Scratch(views.sparkSession, "churn")
    later = views.where(F.col("log_day").between(F.lit(cut + dt.timedelta(days=1)), F.lit(end))).select("Contract").distinct()
    known = activity(views, start, cut, horizon).join(later.withColumn("stays", F.lit(1)), "Contract", "left")
    known = scratch.save(known.withColumn("label", F.when(F.col("stays").isNull(), 1.0).otherwise(0.0)), "training")
    now = activity(views, start, end, horizon)
    if known.select("label").distinct().count() < 2:
        return now.select("Contract", (F.expm1("silence") / ((end - start).days + 1)).alias("churn_score"))
    steps = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01),
    ]
    scored = Pipeline(stages=steps).fit(known).transform(now)
    return scored.select("Contract", vector_to_array("probability")[1].alias("churn_score"))
