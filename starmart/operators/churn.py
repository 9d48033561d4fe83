"""Listener churn scoring with Spark ML.

Features are per-listener counts and rates built in one aggregation over the
events, leaving out everything that reveals the outcome: the cancellation
pages, rows of cancelled accounts, and the time of the listener's last
event.  A logistic regression is fitted on listeners whose numeric id is not
divisible by 5; every listener is scored, and the held-out ones measure the
model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.conversions import nonempty
from starmart.functions.timeparts import utc_date

CANCEL_PAGES = ["Cancel", "Cancellation Confirmation"]
COUNTED_PAGES = [
    "NextSong", "Thumbs Up", "Thumbs Down", "Roll Advert", "Add Friend", "Add to Playlist", "Downgrade",
    "Submit Downgrade", "Upgrade", "Submit Upgrade", "Help", "Error", "Settings", "Save Settings", "Home",
    "About", "Logout",
]


def _slug(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def listener_features(events: DataFrame) -> DataFrame:
    """Behaviour features per listener, with the cancellation label."""
    ev = events.where(nonempty("user_id"))
    label = ev.groupBy("user_id").agg(
        F.max((F.col("page") == "Cancellation Confirmation").cast("int")).alias("label")
    )
    usable = ev.where(~F.col("page").isin(CANCEL_PAGES) & (F.col("auth") != "Cancelled"))
    counts = [F.count_if(F.col("page") == p).cast("double").alias(_slug(p)) for p in COUNTED_PAGES]
    agg = usable.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_events"),
        F.count_distinct("session_id").cast("double").alias("n_sessions"),
        F.count_distinct(utc_date("ts")).cast("double").alias("n_days"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        F.avg((F.col("gender") == "M").cast("double")).alias("male"),
        F.avg(F.col("length")).alias("avg_length"),
        ((F.min("ts") - F.min("registration")) / 86_400_000.0).alias("days_registered_at_first"),
        *counts,
    )
    rates = [(F.col(_slug(p)) / F.col("n_events")).alias("r_" + _slug(p)[2:]) for p in COUNTED_PAGES]
    per_day = [
        (F.col("n_events") / F.col("n_days")).alias("events_per_day"),
        (F.col("n_events") / F.col("n_sessions")).alias("events_per_session"),
    ]
    return agg.select("*", *rates, *per_day).join(label, "user_id", "right").na.fill(0.0)


def churn_prediction(events: DataFrame) -> DataFrame:
    """(user_id, churn_score, label, held_out) for every logged-in listener."""
    feats = listener_features(events).withColumn(
        "held_out", F.coalesce(F.col("user_id").try_cast("long") % 5 == 0, F.lit(False))
    )
    cols = [c for c in feats.columns if c not in ("user_id", "label", "held_out")]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0, maxIter=200),
        ]
    ).fit(feats.where(~F.col("held_out")).withColumn("label", F.col("label").cast("double")))
    scored = model.transform(feats.withColumn("label", F.col("label").cast("double")))
    return scored.select(
        "user_id",
        vector_to_array("probability")[1].alias("churn_score"),
        F.col("label").cast("int").alias("label"),
        "held_out",
    )
