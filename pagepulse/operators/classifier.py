"""Bot-account scoring from page-creation activity and user names.

Per-user features are built with grouped aggregates over the clean
events; a logistic regression (Spark ML) is fitted on the users' own bot
flags, leaving out every user with ``user_id % 10 == 0`` so the scores can
be evaluated on users the model never saw.  The flag itself is never a
feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.session import materialize

HOLDOUT_MODULUS = 10
SCORE_DIGITS = 6

FEATURES = ["log_events", "pages_per_event", "log_domains", "hours_covered",
            "hour_entropy", "log_events_per_hour", "name_says_bot", "name_has_digit",
            "name_length", "name_words"]


def user_features(events: DataFrame) -> DataFrame:
    """One row per user: activity volume, spread over domains and hours of
    the day (bots keep no day rhythm), and name cues."""
    per_hour = events.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    spread = per_hour.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("n").alias("total"),
        F.sort_array(F.collect_list("n")).alias("_counts"))
    entropy = F.aggregate(
        "_counts", F.lit(0.0),
        lambda acc, n: acc - (n / F.col("total")) * F.log(n / F.col("total")))
    spread = spread.select("user_id", "hours", entropy.alias("hour_entropy"))

    latest = F.max(F.struct("event_ts", "message_id", "user_name", "user_is_bot"))
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("page_id").alias("pages"),
        F.countDistinct("domain").alias("domains"),
        latest.alias("_last"))
    name = F.col("_last.user_name")
    return (per_user.join(spread, "user_id")
            .select(
                "user_id",
                F.col("_last.user_is_bot").alias("label_flag"),
                F.log1p("events").alias("log_events"),
                (F.col("pages") / F.col("events")).alias("pages_per_event"),
                F.log1p("domains").alias("log_domains"),
                (F.col("hours") / F.lit(24.0)).alias("hours_covered"),
                F.col("hour_entropy"),
                F.log1p(F.col("events") / F.col("hours")).alias("log_events_per_hour"),
                F.lower(name).contains("bot").cast("double").alias("name_says_bot"),
                name.rlike("[0-9]").cast("double").alias("name_has_digit"),
                F.length(name).cast("double").alias("name_length"),
                F.size(F.split(F.trim(name), " +")).cast("double").alias("name_words")))


def bot_account_classifier(events: DataFrame) -> DataFrame:
    """``bot_score`` in [0, 1] for every user, and whether the user was held
    out of training.

    Rows are summed in a fixed order and scores rounded, so the same input
    gives the same scores."""
    feats = user_features(events).withColumn(
        "is_holdout", F.pmod(F.col("user_id"), F.lit(HOLDOUT_MODULUS)) == 0)
    feats = materialize(feats.withColumn("label", F.col("label_flag").cast("double"))
                        .repartition("user_id").sortWithinPartitions("user_id"))
    train = feats.where(~F.col("is_holdout"))
    if not train.take(1):
        # Nobody to learn from: every user gets the uninformative score.
        return feats.select("user_id", "is_holdout", F.lit(0.5).alias("bot_score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.01, elasticNetParam=0.0),
    ]).fit(train)
    return model.transform(feats).select(
        "user_id", "is_holdout",
        F.round(vector_to_array("probability")[1].cast("double"), SCORE_DIGITS).alias("bot_score"))
