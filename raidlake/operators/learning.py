"""Two small models over party line-ups, trained with Spark ML.

Features are the party's class counts per role: for each role's spots (tank 1-2,
healer 3-4, dps 5-8) how many hold each catalog class, one column per (role, class).
Ids, dates and the encounter status are never features.

- ``clear_prediction`` fits a logistic regression on parties of earlier days and
  scores the parties of later days with their probability of clearing.
- ``composition_clusters`` groups the distinct compositions into a few archetypes
  with k-means on the same class-mix vectors.

Both train with Spark ML's distributed optimisers: the data stay partitioned and
only the model's coefficients (one per feature) travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions.columns import all_filled, composition
from raidlake.operators.lineups import drop_incomplete, latest_fetch, pivot_spots
from raidlake.schemas import ROLE_SPOTS, SPOT_COLUMNS
from raidlake.session import checkpoint_root
from raidlake.sources import tables

TRAIN_BEFORE = "2026-03-23"
ARCHETYPES = 4


def latest_parties(roster: DataFrame) -> DataFrame:
    """Every report's line-up from its greatest query_date over all landing days.

    Adds ``cleared`` (greatest status of those rows is 1) and ``day`` (the latest
    landing day of those rows).
    """
    facts = [F.max("encounter_status").alias("_status"), F.max("insert_date").alias("day")]
    cells = pivot_spots(drop_incomplete(roster), ["report_id", "query_date"], facts=facts)
    latest = latest_fetch(cells, spots=SPOT_COLUMNS + ["_status", "day"])
    return latest.select(
        "report_id", *SPOT_COLUMNS, (F.col("_status") == 1).cast("int").alias("cleared"), "day"
    )


def class_mix_columns(class_ids: list[str], role_spots=ROLE_SPOTS) -> dict:
    """One count column per (role, class): how many of the role's spots hold the class."""
    columns = {}
    for role, spots in role_spots.items():
        for cls in class_ids:
            count = sum(F.when(F.col(s) == cls, 1).otherwise(0) for s in spots)
            columns[f"{role}__{cls}"] = count.cast("double")
    return columns


def catalog_classes(catalog: DataFrame) -> list[str]:
    """The catalog's class ids.

    The catalog is a fixed reference list of playable classes (17 rows), so its ids
    are read once to name the feature columns.
    """
    return sorted(r[0] for r in catalog.select("class_id").distinct().collect())


def with_features(parties: DataFrame, class_ids: list[str]) -> DataFrame:
    mix = class_mix_columns(class_ids)
    table = parties.select("*", *[col.alias(name) for name, col in mix.items()])
    return VectorAssembler(inputCols=list(mix), outputCol="features").transform(table)


def _materialized(df: DataFrame) -> DataFrame:
    """Write the model input to the shared checkpoint folder once.

    The optimisers pass over their input many times; reading it back from the
    checkpoint avoids recomputing the roster pivot on every pass and keeps the
    lineage short if an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def clear_prediction_df(roster: DataFrame, catalog: DataFrame, train_before=TRAIN_BEFORE) -> DataFrame:
    cutoff = tables.as_date(train_before)
    parties = latest_parties(roster).where(all_filled(SPOT_COLUMNS))
    data = _materialized(with_features(parties, catalog_classes(catalog)))
    train = data.where(F.col("day") < F.lit(cutoff))
    test = data.where(F.col("day") >= F.lit(cutoff))
    model = LogisticRegression(
        featuresCol="features", labelCol="cleared", regParam=0.01, elasticNetParam=0.0, maxIter=100
    ).fit(train.withColumn("cleared", F.col("cleared").cast("double")))
    scored = model.transform(test)
    return scored.select("report_id", vector_to_array("probability")[1].alias("p_clear"))


def composition_clusters_df(roster: DataFrame, catalog: DataFrame, k: int = ARCHETYPES, seed: int = 7) -> DataFrame:
    parties = latest_parties(roster).where(all_filled(SPOT_COLUMNS))
    comps = parties.groupBy(composition().alias("composition")).agg(
        F.count(F.lit(1)).alias("parties"), F.min(F.struct(*SPOT_COLUMNS)).alias("spots")
    ).select("composition", "parties", "spots.*")
    data = _materialized(with_features(comps, catalog_classes(catalog)).withColumn(
        "parties", F.col("parties").cast("double")
    ))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", weightCol="parties").fit(data)
    clustered = model.transform(data)
    return clustered.select(
        "composition", F.col("parties").cast("bigint").alias("parties"), F.col("cluster").cast("int")
    )


def clear_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return clear_prediction_df(tables.party_roster(spark, folder), tables.class_catalog(spark, folder))


def composition_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return composition_clusters_df(tables.party_roster(spark, folder), tables.class_catalog(spark, folder))


def evaluate_clear_prediction(predictions: DataFrame, parties: DataFrame, train_before=TRAIN_BEFORE) -> dict:
    """Held-out quality: ROC AUC, mean log loss, and the log loss of the training rate."""
    cutoff = tables.as_date(train_before)
    labelled = predictions.join(parties.select("report_id", "cleared"), "report_id")
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="p_clear", labelCol="cleared", metricName="areaUnderROC"
    ).evaluate(labelled.withColumn("cleared", F.col("cleared").cast("double")))
    base = parties.where(F.col("day") < F.lit(cutoff)).agg(F.avg("cleared")).first()[0]
    eps = 1e-12

    def log_loss(p):
        p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        return -(F.col("cleared") * F.log(p) + (1 - F.col("cleared")) * F.log(1 - p))

    losses = labelled.agg(
        F.avg(log_loss(F.col("p_clear"))).alias("model"), F.avg(log_loss(F.lit(base))).alias("base")
    ).first()
    return {"auc": auc, "log_loss": losses["model"], "base_log_loss": losses["base"], "train_rate": base}

