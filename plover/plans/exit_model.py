"""Which households still in poverty look closest to exiting it.

A logistic-regression model (Spark ML, trained distributed) learns from households
whose latest status is known: exited against still poor. Features are the
household's profile (type, main cause of poverty, members) and the aid it
received (distinct records, total amount, kinds of aid). The model then scores
every household whose latest status is still poor; ``exit_probability`` ranks them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.plans.households import EXITED
from plover.plans.warehouse import household_latest_status
from plover.session import save
from plover.sources.tables import read_table

# Poverty-exit status values used by the household registry, beside EXITED.
STILL_POOR = ("未脱贫", "返贫", "预脱贫")

CATEGORICAL = ["type", "zhipin"]
NUMERIC = ["members", "aid_count", "aid_amount_log", "aid_kinds"]


def household_features(households: DataFrame, aid: DataFrame) -> DataFrame:
    """Latest household rows with their aid totals (zero when none) as model inputs."""
    per_record = (aid.where(F.col("house_id").isNotNull())
                  .select("house_id", "aid_id", "amount", F.trim("title").alias("title"))
                  .groupBy("house_id", "aid_id").agg(F.max("amount").alias("amount"), F.max("title").alias("title")))
    totals = per_record.groupBy("house_id").agg(
        F.count(F.lit(1)).alias("aid_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("aid_amount"),
        F.countDistinct("title").alias("aid_kinds"))
    latest = household_latest_status(households)
    return (latest.join(totals, "house_id", "left")
            .select("house_id", "tuopin_status",
                    *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
                    F.col("members").cast("double").alias("members"),
                    F.coalesce("aid_count", F.lit(0)).cast("double").alias("aid_count"),
                    F.log1p(F.coalesce("aid_amount", F.lit(0.0))).alias("aid_amount_log"),
                    F.coalesce("aid_kinds", F.lit(0)).cast("double").alias("aid_kinds")))


def labelled(features: DataFrame, exited: str = EXITED, still_poor: tuple[str, ...] = STILL_POOR) -> DataFrame:
    known = features.where(F.col("tuopin_status").isin(exited, *still_poor))
    return known.withColumn("label", (F.col("tuopin_status") == exited).cast("double"))


def exit_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train(training: DataFrame) -> PipelineModel:
    return exit_pipeline().fit(training)


def score(model: PipelineModel, features: DataFrame, still_poor: tuple[str, ...] = STILL_POOR) -> DataFrame:
    """``(house_id, tuopin_status, exit_probability)`` for households still in poverty."""
    poor = features.where(F.col("tuopin_status").isin(*still_poor))
    scored = model.transform(poor)
    return scored.select("house_id", "tuopin_status",
                         F.element_at(vector_to_array(F.col("probability")), 2).alias("exit_probability"))


def household_exit_classifier(households: DataFrame, aid: DataFrame) -> DataFrame:
    """Scores for all households still in poverty; none if there are none to learn from or to score."""
    features = save(household_features(households, aid))
    training = labelled(features)
    if training.isEmpty():
        return features.select("house_id", "tuopin_status", F.lit(0.0).alias("exit_probability")).where(F.lit(False))
    return score(train(training), features)


def household_exit_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    return household_exit_classifier(read_table(spark, base, "households"), read_table(spark, base, "aid_records"))
