"""Model registry rules: champion promotion, model drift, latest entries.

A version is promoted when its validation score is at least the current
champion's.  The champion's score is always the best score seen so far, so
"promoted" is "score >= running maximum of earlier scores": one running max
per registry (a window over that registry's versions), no loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_number(col: str = "version") -> Column:
    """Numeric part of a ``v001``-style version (orders versions numerically)."""
    return F.regexp_extract(F.col(col), r"(\d+)$", 1).cast("long")


def distinct_versions(registry: DataFrame, by: str = "registry", version: str = "version") -> DataFrame:
    """One row per (registry, version); entries logged twice are identical."""
    return registry.dropDuplicates([by, version])


def with_reference_best(versions: DataFrame, score: Column, by: str = "registry",
                        version: str = "version") -> DataFrame:
    """Add ``_vno``, ``_score`` and ``_ref`` (best non-null score of earlier versions)."""
    w = (Window.partitionBy(by).orderBy("_vno")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (versions.withColumn("_vno", version_number(version)).withColumn("_score", score)
            .withColumn("_ref", F.max("_score").over(w)))


def champions(registry: DataFrame, score: Column, by: str = "registry",
              version: str = "version") -> DataFrame:
    """Per registry: champion version and score after the last version (the
    best score, the latest version on ties; null if no version has a
    score), number of versions and number of promotions."""
    v = with_reference_best(distinct_versions(registry, by, version), score, by, version)
    promoted = F.col("_score").isNotNull() & (F.col("_ref").isNull() | (F.col("_score") >= F.col("_ref")))
    best = F.max_by(F.struct(F.col(version).alias("v"), F.col("_score").alias("s")),
                    F.when(F.col("_score").isNotNull(),
                           F.struct(F.col("_score").alias("s"), F.col("_vno").alias("n"))))
    out = v.groupBy(by).agg(best.alias("_best"), F.count("*").alias("versions"),
                            F.count_if(promoted).alias("promotions"))
    has = F.col("_best.s").isNotNull()
    return out.select(by, F.when(has, F.col("_best.v")).alias("champion_version"),
                      F.when(has, F.col("_best.s")).alias("champion_f1"),
                      F.col("versions").cast("long"), F.col("promotions").cast("long"))


def model_drift(registry: DataFrame, score: Column, by: str = "registry",
                version: str = "version") -> DataFrame:
    """Per version: best earlier score, drop against it (0 without a
    reference, null without a score) and whether it is strictly worse."""
    v = with_reference_best(distinct_versions(registry, by, version), score, by, version)
    drop = (F.when(F.col("_score").isNull(), F.lit(None).cast("double"))
            .when(F.col("_ref").isNull(), F.lit(0.0))
            .otherwise(F.col("_ref") - F.col("_score")))
    return v.select(by, version, F.col("_score").alias("f1"), F.col("_ref").alias("reference_best_f1"),
                    drop.alias("metric_drop"),
                    F.coalesce(drop > 0, F.lit(False)).alias("is_model_drift"))


def latest_records(registry: DataFrame, by: str = "registry", version: str = "version",
                   at: str = "created_at") -> DataFrame:
    """Per registry: logged entries (repeats included) and the latest entry
    (greatest time, then the later version)."""
    latest = F.max_by(F.struct(F.col(version).alias("v"), F.col(at).alias("t"),
                               F.col("model_type").alias("m"),
                               F.col("validation_metrics.f1").alias("f")),
                      F.struct(F.col(at), version_number(version)))
    out = registry.groupBy(by).agg(F.count("*").alias("records"), latest.alias("_l"))
    return out.select(by, F.col("records").cast("long"), F.col("_l.v").alias("latest_version"),
                      F.col("_l.t").alias("latest_created_at"), F.col("_l.m").alias("latest_model_type"),
                      F.col("_l.f").alias("latest_f1"))
