"""Learned jobs: ship type from movement, and incident likelihood of ship-pair encounters.

Features are built with DataFrame aggregations (partial, per ship or per ship
pair); models are Spark ML pipelines, trained and scored on the cluster.
Each job splits by a hash of the entity id, so the held-out part is stable
across runs, and returns its held-out rows with their labels so accuracy can
be measured.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.functions.geo import utc_day
from seawake.operators.rollups import ship_types

UNKNOWN_TYPES = ("UNDEFINED", "OTHER", "UNKNOWN")


def _split(col: str, test_percent: int = 25) -> F.Column:
    return F.when(F.pmod(F.xxhash64(col), F.lit(100)) < test_percent, F.lit("test")).otherwise(F.lit("train"))


def movement_features(reports: DataFrame) -> DataFrame:
    """Per ship: speed distribution, stillness, activity and spatial spread."""
    # From 102.2 on the value means "not available"; such reports still count as activity.
    sog = F.when(~F.isnan("sog") & (F.col("sog") < 102.2), F.col("sog"))
    feats = reports.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("pings"),
        F.avg(sog).alias("mean_sog"), F.stddev_pop(sog).alias("sd_sog"), F.max(sog).alias("max_sog"),
        F.percentile_approx(sog, 0.9, 1000).alias("p90_sog"),
        F.avg((sog < 0.5).cast("double")).alias("still_share"),
        F.avg((sog > 15).cast("double")).alias("fast_share"),
        F.countDistinct(utc_day("ts")).alias("days"),
        (F.max("lat") - F.min("lat")).alias("lat_span"), (F.max("lon") - F.min("lon")).alias("lon_span"),
    )
    return feats.na.fill(0.0)


FEATURES = ("pings", "mean_sog", "sd_sog", "max_sog", "p90_sog", "still_share", "fast_share", "days",
            "lat_span", "lon_span")


def vessel_type_classifier(valid: DataFrame, materialize, seed: int = 7) -> DataFrame:
    """Predicted ship type per ship; ships with a known type are split into train and test.

    Output: mmsi, known_type (NULL when the ship reports none), split
    ('train', 'test' or 'predict'), predicted_type, confidence.
    """
    types = ship_types(valid).where(~F.col("ship_type").isin(*UNKNOWN_TYPES)).withColumnRenamed(
        "ship_type", "known_type")
    # One row per ship, stored once for the fits and the scoring.
    data = materialize(movement_features(valid).join(types, "mmsi", "left").withColumn(
        "split", F.when(F.col("known_type").isNull(), F.lit("predict")).otherwise(_split("mmsi"))))
    train = data.where(F.col("split") == "train")
    indexer = StringIndexer(inputCol="known_type", outputCol="label", handleInvalid="keep").fit(train)
    model = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        RandomForestClassifier(numTrees=60, maxDepth=6, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels),
    ]).fit(train)
    scored = model.transform(data)
    return scored.select(
        "mmsi", "known_type", "split", "predicted_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def pair_features(encounters: DataFrame) -> DataFrame:
    """Per ship pair: closeness, duration, geometry and speeds of its encounters."""
    return encounters.groupBy("mmsi_1", "mmsi_2").agg(
        F.count(F.lit(1)).alias("ping_pairs"),
        F.min("dist_m").alias("min_dist_m"), F.avg("dist_m").alias("mean_dist_m"),
        (F.max("time_bucket") - F.min("time_bucket") + 1).alias("minutes"),
        F.avg("course_diff").alias("mean_course_diff"),
        F.min(F.least("sog_1", "sog_2")).alias("min_sog"), F.max(F.greatest("sog_1", "sog_2")).alias("max_sog"),
        F.min("time_1").alias("first_time"),
    )


PAIR_FEATURES = ("ping_pairs", "min_dist_m", "mean_dist_m", "minutes", "mean_course_diff", "min_sog", "max_sog")


def encounter_incident_classifier(encounters: DataFrame, matches: DataFrame, incidents: DataFrame) -> DataFrame:
    """Score ship pairs by how likely their encounters are a reported collision or near miss.

    A pair is labelled 1 when a collision or near-miss report names it and
    was matched to its encounters. Output: mmsi_1, mmsi_2, the features,
    label, split and score (probability of the positive class).
    """
    positives = (
        matches.where("matched").join(incidents.select("incident_id", "mmsi_a", "mmsi_b"), "incident_id")
        .select(F.least("mmsi_a", "mmsi_b").alias("mmsi_1"), F.greatest("mmsi_a", "mmsi_b").alias("mmsi_2"))
        .distinct().withColumn("label", F.lit(1.0))
    )
    # Courses reported as NaN make some course features NaN; the model reads them as 0.
    features = pair_features(encounters).na.fill(0.0, subset=list(PAIR_FEATURES))
    data = features.join(positives, ["mmsi_1", "mmsi_2"], "left").na.fill(
        {"label": 0.0}).withColumn("split", _split(F.concat_ws("-", "mmsi_1", "mmsi_2")))
    # Positives are rare: weight the classes by the overall positive rate (one number).
    rate = data.agg(F.avg("label")).first()[0] or 0.0
    train = data.where(F.col("split") == "train").withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(1 - rate)).otherwise(F.lit(max(rate, 1e-3))))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(PAIR_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01),
    ]).fit(train)
    return model.transform(data).select(
        "mmsi_1", "mmsi_2", *PAIR_FEATURES, "label", "split",
        F.try_element_at(vector_to_array("probability"), F.lit(2)).alias("score"),
    )
