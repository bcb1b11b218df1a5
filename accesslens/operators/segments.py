"""Behaviour features per user, segments (k-means) and tag prediction.

Features come only from a user's parsed log records: volume (records,
upload, download, providers) on a log scale, plus the user's provider mix
as a fixed-width vector: each provider hashes to one of ``mix_width``
slots, weighted by its share of the user's records. The mix is built from
per-(user, provider) counts, so a busy account contributes one entry per
provider it visited, never its raw records.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.approx import hash_fraction
from accesslens.session import work_dir

log_ = logging.getLogger(__name__)

MIX_WIDTH = 128
VOLUME_COLUMNS = ["log_records", "log_upload", "log_download", "log_providers"]
# The customer segments a tag can name.
TAGS = ["home", "business", "iot", "roaming"]


def user_features(log: DataFrame, mix_width: int = MIX_WIDTH) -> DataFrame:
    """One row per user: volume columns and ``features`` (a dense vector)."""
    per_pair = log.groupBy("user_id", "sp_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("upload").alias("up"),
        F.sum("download").alias("down"),
    )
    slot = F.pmod(F.xxhash64("sp_name"), F.lit(mix_width)).cast("int")
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("n").alias("records"),
        F.sum("up").alias("upload"),
        F.sum("down").alias("download"),
        F.count(F.lit(1)).alias("providers"),
        F.collect_list(F.struct(slot.alias("slot"), F.col("n").alias("n"))).alias("_mix"),
    )
    mix = F.transform(
        F.sequence(F.lit(0), F.lit(mix_width - 1)),
        lambda i: F.aggregate(
            F.filter(F.col("_mix"), lambda e: e["slot"] == i),
            F.lit(0.0),
            lambda acc, e: acc + e["n"].cast("double"),
        )
        / F.col("records").cast("double"),
    )
    volume = [
        F.log1p(F.col("records").cast("double")).alias("log_records"),
        F.log1p(F.greatest(F.col("upload"), F.lit(0)).cast("double")).alias("log_upload"),
        F.log1p(F.greatest(F.col("download"), F.lit(0)).cast("double")).alias("log_download"),
        F.log1p(F.col("providers").cast("double")).alias("log_providers"),
    ]
    base = per_user.select("user_id", "records", "upload", "download", "providers", *volume, array_to_vector(mix).alias("mix"))
    assembler = VectorAssembler(inputCols=[*VOLUME_COLUMNS, "mix"], outputCol="features")
    return assembler.transform(base)


def _stored_features(log: DataFrame) -> DataFrame:
    """``user_features``, written once: training reads them many times, and the log is far larger."""
    work_dir(log.sparkSession)
    return user_features(log).checkpoint()


def user_segments_kmeans(log: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Cluster users into ``k`` behaviour segments (standardised features)."""
    feats = _stored_features(log)
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="scaled", predictionCol="segment", maxIter=40),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "user_id",
        F.col("segment").cast("bigint").alias("segment"),
        F.col("records").alias("access_count"),
        F.col("providers").alias("provider_count"),
        (F.col("upload") + F.col("download")).cast("bigint").alias("total"),
    )


@dataclass
class TagClassification:
    """A trained tag model, its held-out accuracy and the predicted tags."""

    model: PipelineModel
    accuracy: float | None
    held_out: int
    correct: int
    predictions: DataFrame


def _tag_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="tag", outputCol="label", stringOrderType="alphabetAsc"),
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="scaled", labelCol="label", family="multinomial", maxIter=200, regParam=0.01
            ),
        ]
    )


def train_tag_classifier(
    log: DataFrame, current_tags: DataFrame, train_fraction: float = 0.8, seed: int = 5
) -> TagClassification:
    """Learn tags from tagged users' features; predict every untagged user.

    The model is fit on a random ``train_fraction`` of the tagged users that
    have records and scored on the rest; that same model tags the untagged.
    The split hashes each user id with ``seed``, so it is the same under any
    partitioning and the two parts never overlap.
    """
    feats = _stored_features(log)
    known = current_tags.filter(F.col("tag").isin(TAGS)).select("user_id", "tag")
    labelled = feats.join(known, "user_id")
    in_train = hash_fraction("user_id", seed=seed) < F.lit(train_fraction)
    train, test = labelled.filter(in_train), labelled.filter(~in_train)
    model = _tag_pipeline().fit(train)
    indexer = model.stages[0]
    to_tag = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = to_tag.transform(model.transform(test))
    held_out, correct = scored.agg(
        F.count(F.lit(1)), F.sum((F.col("predicted") == F.col("tag")).cast("int"))
    ).first()
    accuracy = (correct / held_out) if held_out else None
    log_.info("tag classifier held-out accuracy %s on %d users", accuracy, held_out)
    untagged = feats.join(current_tags.select("user_id"), "user_id", "left_anti")
    predictions = to_tag.transform(model.transform(untagged)).select(
        "user_id", F.col("predicted").alias("tag")
    )
    return TagClassification(model, accuracy, held_out, correct or 0, predictions)
