"""Registry reports over the model registry log (one row per registered version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowship.operators import registry as reg
from slowship.plans.feed import recorded
from slowship.sources.tables import read_table



def validation_f1():
    """The validation F1 of a registry entry."""
    return F.col("validation_metrics.f1")


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_versions")


def champion_by_registry_job(spark: SparkSession, root: str) -> DataFrame:
    return reg.champions(read_registry(spark, root), validation_f1())


def model_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Model drift of every version, appended to the model-drift history."""
    out = reg.model_drift(read_registry(spark, root), validation_f1())
    return recorded(spark, root, out, "model_drift", key="registry")


def latest_registry_records_job(spark: SparkSession, root: str) -> DataFrame:
    return reg.latest_records(read_registry(spark, root))


def _metric_rows(df: DataFrame, section: str, metrics: list[str]) -> DataFrame:
    return df.select("registry", F.lit(section).alias("section"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])))


def monitoring_summary(registry: DataFrame) -> DataFrame:
    """Per registry, in long form (registry, section, metric, value): entry
    and version counts, the latest entry, the champion, validation and
    training figures of the latest version, and model-drift counts.  A
    registry with no entries contributes nothing."""
    latest = reg.latest_records(registry)
    f1 = validation_f1()
    champ = reg.champions(registry, f1)
    drift = reg.model_drift(registry, f1)
    dv = reg.distinct_versions(registry).withColumn("_vno", reg.version_number())
    details = dv.select("registry", F.col("version").alias("champion_version"), F.col("model_type").alias("champion_model_type"),
                        F.col("model_params").alias("champion_params"))
    champ = champ.join(details, ["registry", "champion_version"], "left")
    last = F.max_by(F.struct(F.col("validation_metrics.f1").alias("vf1"),
                             F.col("training_metrics.f1").alias("tf1"),
                             F.col("rows").alias("rows"), F.col("feature_count").alias("fc")), "_vno")
    val = dv.groupBy("registry").agg(
        F.avg(f1).alias("mean_validation_f1"), F.max(f1).alias("best_validation_f1"),
        last.alias("_l"))
    val = val.select("registry", "mean_validation_f1", "best_validation_f1",
                     F.col("_l.vf1").alias("latest_validation_f1"),
                     F.col("_l.tf1").alias("latest_training_f1"),
                     F.col("_l.rows").alias("latest_training_rows"),
                     F.col("_l.fc").alias("latest_feature_count"))
    md = drift.withColumn("_vno", reg.version_number()).groupBy("registry").agg(
        F.count_if("is_model_drift").alias("versions_with_drift"),
        F.max_by("metric_drop", "_vno").alias("latest_metric_drop"))
    parts = [
        _metric_rows(latest, "registry", ["records"]),
        _metric_rows(champ, "registry", ["versions", "promotions"]),
        _metric_rows(latest, "latest", ["latest_version", "latest_created_at", "latest_model_type",
                                        "latest_f1"]),
        _metric_rows(champ, "champion", ["champion_version", "champion_f1", "champion_model_type", "champion_params"]),
        _metric_rows(val, "validation", ["mean_validation_f1", "best_validation_f1",
                                         "latest_validation_f1"]),
        _metric_rows(val, "training", ["latest_training_f1", "latest_training_rows",
                                       "latest_feature_count"]),
        _metric_rows(md, "model_drift", ["versions_with_drift", "latest_metric_drop"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monitoring_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring_summary(read_registry(spark, root))


# ------------------------------------------------------------ reference SQL

_DISTINCT = """(SELECT DISTINCT ON (registry, version) *,
       CAST(regexp_extract(version, '([0-9]+)$', 1) AS BIGINT) AS vno, validation_metrics.f1 AS f1
  FROM model_versions)"""

_WITH_REF = f"""(SELECT *, max(f1) OVER (PARTITION BY registry ORDER BY vno
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ref
                   FROM {_DISTINCT})"""

CHAMPION_BY_REGISTRY_SQL = f"""
SELECT registry,
       arg_max(version, (f1, vno)) FILTER (WHERE f1 IS NOT NULL) AS champion_version,
       max(f1) AS champion_f1,
       count(*) AS versions,
       count(*) FILTER (WHERE f1 IS NOT NULL AND (ref IS NULL OR f1 >= ref)) AS promotions
  FROM {_WITH_REF} GROUP BY registry
"""

MODEL_DRIFT_SQL = f"""
SELECT registry, version, f1, ref AS reference_best_f1,
       CASE WHEN f1 IS NULL THEN NULL WHEN ref IS NULL THEN 0.0 ELSE ref - f1 END AS metric_drop,
       coalesce(CASE WHEN f1 IS NULL THEN NULL WHEN ref IS NULL THEN 0.0 ELSE ref - f1 END > 0, FALSE)
         AS is_model_drift
  FROM {_WITH_REF}
"""

LATEST_REGISTRY_RECORDS_SQL = """
SELECT registry, count(*) AS records,
       arg_max(version, (created_at, CAST(regexp_extract(version, '([0-9]+)$', 1) AS BIGINT))) AS latest_version,
       max(created_at) AS latest_created_at,
       arg_max_null(model_type, (created_at, CAST(regexp_extract(version, '([0-9]+)$', 1) AS BIGINT)))
         AS latest_model_type,
       arg_max_null(validation_metrics.f1, (created_at, CAST(regexp_extract(version, '([0-9]+)$', 1) AS BIGINT)))
         AS latest_f1
  FROM model_versions GROUP BY registry
"""
