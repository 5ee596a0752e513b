"""Model jobs: feature layout, class weights, folds, training, grid search,
refit, importance, registry and scoring.

Training rows are the accumulated table after the last feed batch (latest
arrival of each order, cleaned), restricted to labels 0 and 1.  They are
written once per job to the shared checkpoint folder, so the many passes of
fitting read a short lineage.  A registered version holds its feature transform and
classifier as one SQL expression over the raw columns.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowship import settings
from slowship.ml.features import feature_target_split, fit_feature_layout, nonzero_slots
from slowship.ml.joint_logistic import Columns, TrainingSet, fit_together, in_memory, pack, predictions
from slowship.ml.joint_trees import Tree
from slowship.ml.logistic import LogisticModel
from slowship.ml.models import (
    PREDICTION, Candidate, class_weights, confusion_metrics, default_grid, fit_candidate,
    with_label_and_weight,
)
from slowship.ml.scoring import prediction_sql
from slowship.ml.validation import METRICS, Fitted, cross_validate, fold_uses, index_training_rows, refit, search_and_refit
from slowship.operators.accumulate import arrival_spans, as_of, batch_number, upsert_latest
from slowship.operators.ordering import time_sort
from slowship.operators.registry import champions
from slowship.plans.feed import clean_staged, stage_feed
from slowship.session import run_dir, state_dir
from slowship.sources.history import history_append, history_scan
from slowship.sources.csv_io import csv_scan, csv_sink
from slowship.sources.tables import SCHEMAS, read_table, table_path

TARGET = settings.TARGET_COLUMN
KEY = settings.KEY_COLUMN
REGISTRY_NAME = "slow-delivery"


def labelled(df: DataFrame) -> DataFrame:
    """Rows whose label is one of the two classes."""
    return df.where(F.col(TARGET).isin(0, 1))


def training_rows(spark: SparkSession, root: str, through_batch: int | None = None) -> DataFrame:
    """Accumulated table (after ``through_batch``, default the last batch)
    with labels 0 or 1, written once and read back."""
    folder = run_dir(spark, "training_rows")
    rows = clean_staged(spark, root, folder).rows
    if through_batch is not None:
        rows = rows.where(batch_number() <= through_batch)
    path = os.path.join(folder, "rows")
    labelled(upsert_latest(rows, KEY, settings.FEED_COLUMNS)).write.parquet(path)
    return spark.read.parquet(path)


def full_model(layout, classifier) -> PipelineModel:
    """Feature transform and classifier as one saveable pipeline."""
    if isinstance(classifier, LogisticModel):
        classifier = SQLTransformer(statement=f"SELECT *, CAST({prediction_sql(layout, classifier)} AS DOUBLE) AS {PREDICTION} FROM __THIS__")
    return PipelineModel(stages=[*layout.model.stages, classifier])


def fit_on_all(train: DataFrame, cand: Candidate):
    """Fit the transform and ``cand`` on all of ``train``; returns (layout,
    model, encoded rows)."""
    layout = fit_feature_layout(train)
    weights = class_weights(train) if cand.balanced else None
    enc = layout.transform(with_label_and_weight(train, weights)).cache()
    model = fit_candidate(cand, enc)
    return layout, model, enc


# ---------------------------------------------------------------- jobs

def fit_feature_transform_job(spark: SparkSession, root: str) -> DataFrame:
    """The fitted feature layout: one row per output slot."""
    return fit_feature_layout(training_rows(spark, root)).slots(spark)


def encode_scoring_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows as non-zero slots of the layout fitted on training rows."""
    layout = fit_feature_layout(training_rows(spark, root))
    scoring = read_table(spark, root, "scoring_requests")
    return nonzero_slots(layout.transform(scoring), KEY)


def class_weights_job(spark: SparkSession, root: str) -> DataFrame:
    return class_weights(training_rows(spark, root))


def time_series_folds_job(spark: SparkSession, root: str) -> DataFrame:
    return fold_uses(index_training_rows(training_rows(spark, root)))


def _logistic_champion() -> Candidate:
    return Candidate(0, "logistic_regression", {"C": 0.5, "class_weight": "balanced", "max_iter": 1000})


def _tree() -> Candidate:
    return Candidate(0, "decision_tree", {"class_weight": "balanced", "max_depth": 8,
                                          "min_samples_leaf": 5, "min_samples_split": 2})


def train_logistic_job(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression (C = 0.5); the
    model is saved with its feature transform."""
    layout, model, enc = fit_on_all(training_rows(spark, root), _logistic_champion())
    full_model(layout, model).save(os.path.join(run_dir(spark, "logistic"), "model"))
    enc.unpersist()
    names = layout.feature_names
    coef = model.coefficients.toArray().tolist()
    rows = [(n, float(c)) for n, c in zip(names, coef)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature_name string, coefficient double")


def train_decision_tree_job(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the balanced depth-8 tree on its training rows; the
    model is saved with its feature transform."""
    train = training_rows(spark, root)
    layout, model, enc = fit_on_all(train, _tree())
    full_model(layout, model).save(os.path.join(run_dir(spark, "tree"), "model"))
    out = model.transform(enc).select(KEY, F.col(PREDICTION).cast("int").alias("predict"))
    return out


VALIDATION_SCHEMA = ("batch_id string, best_model_type string, best_params string, "
                     "avg_metrics struct<accuracy:double, precision:double, recall:double, f1:double>, "
                     "fold_metrics array<struct<fold:int, accuracy:double, precision:double, recall:double, f1:double>>")


def validation_record(cv: DataFrame, batch_id: str | None) -> DataFrame:
    best = cv.where("is_best")
    return best.select(F.lit(batch_id).alias("batch_id"), F.col("model_type").alias("best_model_type"),
                       F.col("params").alias("best_params"),
                       F.struct("accuracy", "precision", "recall", "f1").alias("avg_metrics"),
                       "fold_metrics")


def cross_validate_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean time-ordered fold metrics of every grid candidate and the winner;
    the winner's validation record is appended to the validation history."""
    train = training_rows(spark, root)
    cv = cross_validate(index_training_rows(train), default_grid())
    path = os.path.join(state_dir(spark, "history", root), "validation")
    history_append(validation_record(cv, "all"), path)
    return cv.drop("fold_metrics")


REGISTRY_SCHEMA = T.StructType([
    T.StructField("registry", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("batch_id", T.StringType()), T.StructField("model_type", T.StringType()),
    T.StructField("model_params", T.StringType()),
    T.StructField("validation_metrics", T.StructType([
        T.StructField(m, T.DoubleType()) for m in ("accuracy", "precision", "recall", "f1")])),
    T.StructField("training_metrics", T.StructType([
        T.StructField(m, T.DoubleType()) for m in ("accuracy", "precision", "recall", "f1")])),
    T.StructField("rows", T.LongType()), T.StructField("feature_count", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("prediction_sql", T.StringType()),
    T.StructField("drop_columns", T.ArrayType(T.StringType())),
])


def refit_and_register(spark: SparkSession, train: DataFrame, cv: DataFrame, registry_dir: str,
                       version: str, batch_id: str) -> dict:
    """Refit the grid winner on all training rows and register it, with its
    feature transform, as ``version`` (replacing an earlier record
    of the same version).  Returns the training record."""
    record = refit_winner(spark, train, cv, version, batch_id)
    register(spark, [record], registry_dir)
    return record


def refit_winner(spark: SparkSession, train: DataFrame, cv: DataFrame, version: str, batch_id: str) -> dict:
    """Refit the grid winner on all training rows.  The record holds its registry entry and importance table."""
    val = cv.where("is_best").first()
    cand = next(c for c in default_grid() if c.index == val["candidate"])
    return version_record(refit(feature_target_split(train), cand), cand, val, version, batch_id)


def version_record(fitted: Fitted, cand: Candidate, val: Mapping[str, float], version: str, batch_id: str) -> dict:
    """What is kept of a version: ``val`` holds the mean validation metrics of its candidate."""
    layout, model, metrics, shares = fitted
    n, predict = sum(shares), prediction_sql(layout, model)
    entry = (REGISTRY_NAME, version, batch_id, cand.model_type, json.dumps(cand.params, sort_keys=True),
             tuple(val[m] for m in METRICS), tuple(metrics.values()), n, len(layout.feature_names),
             dt.datetime.now().replace(microsecond=0), predict, list(settings.DROP_BEFORE_TRAINING))
    importance = [(*r[:3], batch_id, version) for r in ranked_importance(model, layout.feature_names, layout.categories)]
    return {"model_type": cand.model_type, "params": cand.params_text, "rows": n, "feature_count": len(layout.feature_names),
            "share_0": shares[0] / n if n else 0.0, "share_1": shares[1] / n if n else 0.0, **metrics, "validation_f1": val["f1"],
            "model": model, "layout": layout, "prediction_sql": predict, "entry": entry, "importance": importance}


def register(spark: SparkSession, records: list[dict], registry_dir: str) -> None:
    """Write the entries and importance tables of new versions."""
    history_append(spark.createDataFrame([i for r in records for i in r["importance"]], IMPORTANCE_SCHEMA).coalesce(1),
                   os.path.join(registry_dir, "importance"), key="version")
    history_append(spark.createDataFrame([r["entry"] for r in records], REGISTRY_SCHEMA).coalesce(1),
                   os.path.join(registry_dir, "entries"), key="version")


IMPORTANCE_SCHEMA = T.StructType([
    T.StructField("feature_name", T.StringType()), T.StructField("importance", T.DoubleType()), T.StructField("rank", T.IntegerType()),
    T.StructField("batch_id", T.StringType()), T.StructField("version", T.StringType())])


def version_importance(spark: SparkSession, registry_dir: str) -> DataFrame:
    """The importance tables saved with the versions of a registry."""
    return history_scan(spark, os.path.join(registry_dir, "importance"), IMPORTANCE_SCHEMA)


def registry_dir(spark: SparkSession, root: str) -> str:
    return state_dir(spark, "registry", root)


def registry_entries(spark: SparkSession, root: str) -> DataFrame:
    return history_scan(spark, os.path.join(registry_dir(spark, root), "entries"), REGISTRY_SCHEMA)


def _last_batch(train: DataFrame) -> str:
    return train.agg(F.max_by("batch_id", batch_number())).first()[0]


def refit_best_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Refit the grid winner on all training rows, register it, and report it."""
    train = training_rows(spark, root)
    best, winner, fitted = search_and_refit(index_training_rows(train), default_grid())
    last = _last_batch(train)
    rec = version_record(fitted, winner, dict(zip(METRICS, best[3:7])), f"v{int(last.split('_')[-1]):03d}", last)
    register(spark, [rec], registry_dir(spark, root))
    out = spark.createDataFrame([(rec["model_type"], rec["params"], rec["rows"], rec["feature_count"],
                                  rec["share_0"], rec["share_1"], rec["accuracy"], rec["precision"],
                                  rec["recall"], rec["f1"], rec["validation_f1"])],
                                "model_type string, params string, rows bigint, feature_count int, "
                                "share_0 double, share_1 double, accuracy double, precision double, "
                                "recall double, f1 double, validation_f1 double")
    history_append(out.withColumn("batch_id", F.lit(last)),
                   os.path.join(state_dir(spark, "history", root), "training"))
    return out


def ranked_importance(model, names: list[str], categories: dict[str, list[str]] | None = None) -> list[tuple[str, float, int]]:
    """Name, importance (tree: share of impurity decrease; logistic: signed
    coefficient) and rank by magnitude (slot order on ties) of every slot."""
    if isinstance(model, Tree):
        imp = model.importances([n.removeprefix("num__") for n in names if n.startswith("num__")], categories)
    elif isinstance(model, DecisionTreeClassificationModel):
        imp = model.featureImportances.toArray().tolist()
    elif isinstance(model, LogisticModel):
        imp = model.coefficients.toArray().tolist()
    else:
        raise ValueError("unsupported model")
    order = sorted(range(len(imp)), key=lambda i: (-abs(imp[i]), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(names[i], float(imp[i]), rank[i]) for i in range(len(imp))]


def importance_table(spark: SparkSession, model, names: list[str], k: int = settings.TOP_FEATURES) -> DataFrame:
    """``ranked_importance`` with a flag for the first ``k``."""
    return spark.createDataFrame([(*r, r[2] <= k) for r in ranked_importance(model, names)],
                                 "feature_name string, importance double, rank int, is_top10 boolean")


def feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every slot of the refitted winner, as saved with its version."""
    refit_best_model_job(spark, root)
    latest = registry_entries(spark, root).agg(F.max_by("version", "created_at")).first()[0]
    return version_importance(spark, registry_dir(spark, root)).where(F.col("version") == latest).select(
        "feature_name", "importance", "rank", (F.col("rank") <= settings.TOP_FEATURES).alias("is_top10"))


def champion_entry(spark: SparkSession, root: str):
    """The registry entry of the current champion, or ``None``."""
    entries = registry_entries(spark, root)
    champ = champions(entries, F.col("validation_metrics.f1")).first()
    if champ is None or champ["champion_version"] is None:
        return None
    return entries.where(F.col("version") == champ["champion_version"]).first()


def score_orders(spark: SparkSession, scoring: DataFrame, prediction: str, out_dir: str) -> DataFrame:
    """Score every input row with a registered model's ``prediction`` expression: all
    input columns plus ``predict``.  Scoring applies no cleaning; the expression fills
    and encodes.  Fails if a feature column is missing."""
    missing = [c for c in settings.MODEL_NUMERIC_FEATURES + settings.MODEL_CATEGORICAL_FEATURES if c not in scoring.columns]
    if missing:
        raise ValueError(f"scoring input lacks feature columns: {missing}")
    started = time.time()
    scored = scoring.select(*[F.col(f"`{c}`") for c in scoring.columns], F.expr(prediction).alias("predict"))
    scored.write.parquet(os.path.join(out_dir, "predictions"))
    out = spark.read.schema(scored.schema).parquet(os.path.join(out_dir, "predictions"))
    log = spark.createDataFrame([(out.count(), time.time() - started)], "rows_scored bigint, seconds double")
    log.write.json(os.path.join(out_dir, "scoring_log"))
    return out


def champion_prediction(spark: SparkSession, root: str) -> str:
    """The prediction expression of the registry's champion; an error if there is none."""
    champ = champion_entry(spark, root)
    if champ is None:
        raise RuntimeError("no champion model in the registry: run a training job first")
    return champ["prediction_sql"]


def score_with_champion(spark: SparkSession, root: str, scoring: DataFrame) -> DataFrame:
    """Score ``scoring`` with the champion trained on the feed under ``root``.

    Updates, retraining and refits all register their versions in the same
    registry, so the best of them scores."""
    return score_orders(spark, scoring, champion_prediction(spark, root), run_dir(spark, "scoring"))


def score_csv_with_champion(spark: SparkSession, root: str, csv_path: str) -> DataFrame:
    """Score a headered CSV file of orders and write the predictions as CSV.

    Columns are matched by name; those that the feed doesn't know pass through as
    text.  The predictions are in order of purchase."""
    scored = score_with_champion(spark, root, csv_scan(spark, csv_path, SCHEMAS["scoring_requests"]))
    ordered = time_sort(scored, settings.TIME_COLUMN, KEY) if {settings.TIME_COLUMN, KEY} <= set(scored.columns) else scored
    csv_sink(ordered, os.path.join(run_dir(spark, "scoring"), "predictions_csv"))
    return scored


def ensure_champion(spark: SparkSession, root: str) -> None:
    """Train on the whole feed and register the grid winner if nothing is registered yet."""
    if champion_entry(spark, root) is None:
        refit_best_model_job(spark, root)


def score_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Train a first champion if need be, then score the scoring requests with
    all the columns that their file holds."""
    ensure_champion(spark, root)
    return score_with_champion(spark, root, spark.read.parquet(table_path(root, "scoring_requests")))


def earlier_training_sets(rows: DataFrame, spans: DataFrame, numbers: list[int]) -> dict[int, tuple[TrainingSet, int]]:
    """For each batch of ``numbers``, the accumulated table before it and its size; batches without earlier rows are left out.

    ``spans`` holds the labelled arrivals, ``rows`` all rows whose features get encoded.
    """
    label = F.col(TARGET).cast("int").alias("label")
    # A row enters the table with its batch and leaves it when its order arrives again: two counts for each batch and label.
    moves = spans.select(F.inline(F.array(F.struct(F.col("batch_no").alias("moment"), F.lit(1).alias("n"), label),
                                          F.struct(F.col("replaced_in").alias("moment"), F.lit(-1).alias("n"), label))))
    change = {(r["moment"], r["label"]): r["n"] for r in moves.where("moment IS NOT NULL").groupBy("moment", "label").agg(F.sum("n").alias("n")).collect()}
    sizes, size = {}, [0, 0]
    for moment in range(max(numbers, default=0)):
        size = [n + change.get((moment, k), 0) for k, n in enumerate(size)]
        sizes[moment] = size
    features = settings.MODEL_NUMERIC_FEATURES + settings.MODEL_CATEGORICAL_FEATURES
    nulls = rows.agg(*[F.count_if(F.col(c).isNull() | F.col(c).cast("string").eqNullSafe("NaN")).alias(c) for c in features]).first()

    # Only nulls need the fills of a layout.
    numeric, categorical = ([c for c in kind if nulls[c]] or kind[:1] for kind in (settings.MODEL_NUMERIC_FEATURES, settings.MODEL_CATEGORICAL_FEATURES))

    def training_set(number: int) -> tuple[TrainingSet, int]:
        size = sizes[number - 1]
        layout = fit_feature_layout(as_of(spans, number - 1), numeric, categorical) if any(nulls) else None
        return TrainingSet(number - 1, tuple(sum(size) / (2 * n) if n else 0.0 for n in size), layout.numeric_fills if layout else {},
                           layout.text_fills if layout else {}), sum(size)

    used = [n for n in numbers if sum(sizes[n - 1])]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return dict(zip(used, pool.map(training_set, used)))


def evaluate_before_training_job(spark: SparkSession, root: str) -> DataFrame:
    """Score each feed batch with a model trained on the batches before it only.

    The models of all batches are fitted in shared passes over the arrivals."""
    cleaned = stage_feed(spark, root).rows
    rows = labelled(cleaned).withColumn("batch_no", batch_number())
    path = run_dir(spark, "arrival_spans")
    labelled(arrival_spans(cleaned, KEY, settings.FEED_COLUMNS)).write.parquet(path)
    spans = spark.read.parquet(path)
    tested = {r["batch_no"]: r["count"] for r in rows.groupBy("batch_no").count().collect()}
    sets = earlier_training_sets(rows, spans, sorted(tested))
    values = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in settings.MODEL_CATEGORICAL_FEATURES])))
    known = {c: {settings.CATEGORICAL_FILL_VALUE} for c in settings.MODEL_CATEGORICAL_FEATURES}
    for r in values.where("value IS NOT NULL").distinct().collect():
        known[r["column"]].add(r["value"])
    columns = Columns(tuple(settings.MODEL_NUMERIC_FEATURES), {c: sorted(v) for c, v in known.items()})
    blocks = in_memory(pack(spans, columns, "batch_no", "replaced_in", TARGET))
    mixed = [n for n, (s, _) in sets.items() if all(s.weights)]
    points = fit_together(blocks, columns, [sets[n][0] for n in mixed], [_logistic_champion().params["C"]] * len(mixed)) if mixed else []
    blocks.unpersist()
    models = {n: (sets[n][0], point) for n, point in zip(mixed, points)}
    for n in sets.keys() - models.keys():  # with one label only, that label is predicted
        always = np.zeros(columns.starts[-1])
        always[0] = 1.0 if sets[n][0].weights[1] else -1.0
        models[n] = sets[n][0], always
    metrics = confusion_metrics(predictions(rows, columns, "batch_no", TARGET, models), ["moment"]).collect()
    found = [(f"batch_{m['moment']:04d}", sets[m["moment"]][1], tested[m["moment"]], m["accuracy"], m["precision"], m["recall"], m["f1"]) for m in metrics]
    return spark.createDataFrame(found, "batch_id string, training_rows bigint, tested_rows bigint, accuracy double, "
                                        "precision double, recall double, f1 double")


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over delivery_records for the jobs whose output is exact.

def _training_rows_sql() -> str:
    from slowship.plans.feed_sql import ACCUMULATE_LATEST_ORDERS_SQL
    return f"(SELECT * FROM ({ACCUMULATE_LATEST_ORDERS_SQL}) WHERE {TARGET} IN (0, 1))"


CLASS_WEIGHTS_SQL = f"""
WITH tr AS {_training_rows_sql()}
SELECT CAST({TARGET} AS INTEGER) AS {TARGET}, count(*) AS rows,
       sum(count(*)) OVER () / (2 * count(*)) AS weight
  FROM tr GROUP BY 1
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH tr AS {_training_rows_sql()},
     p AS (SELECT order_id, row_number() OVER (ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id) - 1
                  AS position, count(*) OVER () AS n FROM tr),
     f AS (SELECT unnest(range(0, 4)) AS fold)
SELECT order_id, position, CAST(fold AS INTEGER) AS fold,
       CASE WHEN position < n - (4 - fold) * (n // 5) THEN 'train' ELSE 'test' END AS role
  FROM p, f
 WHERE position < n - (3 - fold) * (n // 5)
"""


def _fit_feature_transform_sql() -> str:
    num = settings.MODEL_NUMERIC_FEATURES
    cat = settings.MODEL_CATEGORICAL_FEATURES
    num_rows = "\nUNION ALL\n".join(
        f"SELECT {i} AS ord, '{c}' AS source_column, quantile_cont({c}, 0.5) AS med FROM tr"
        for i, c in enumerate(num))
    modes = "\nUNION ALL\n".join(
        f"SELECT {j} AS ord, '{c}' AS source_column, coalesce((SELECT v FROM (SELECT {c} AS v, count(*) AS k "
        f"FROM tr WHERE {c} IS NOT NULL GROUP BY 1) ORDER BY k DESC, v LIMIT 1), "
        f"'{settings.CATEGORICAL_FILL_VALUE}') AS fill FROM (SELECT 1)"
        for j, c in enumerate(cat))
    values = "\nUNION ALL\n".join(
        f"SELECT DISTINCT {j} AS ord, '{c}' AS source_column, "
        f"coalesce(tr.{c}, (SELECT fill FROM m WHERE ord = {j})) AS value FROM tr"
        for j, c in enumerate(cat))
    return f"""
WITH tr AS {_training_rows_sql()},
     nm AS (SELECT * FROM ({num_rows}) WHERE med IS NOT NULL),
     m AS ({modes}),
     cv AS ({values}),
     k AS (SELECT count(*) AS kn FROM nm)
SELECT CAST(row_number() OVER (ORDER BY ord) - 1 AS INTEGER) AS slot, 'num__' || source_column AS feature_name,
       source_column, med AS numeric_fill, NULL::VARCHAR AS text_fill
  FROM nm
UNION ALL
SELECT CAST((SELECT kn FROM k) + row_number() OVER (ORDER BY cv.ord, cv.value) - 1 AS INTEGER) AS slot,
       'cat__' || cv.source_column || '_' || cv.value AS feature_name, cv.source_column,
       NULL::DOUBLE AS numeric_fill, m.fill AS text_fill
  FROM cv JOIN m USING (ord)
"""


FIT_FEATURE_TRANSFORM_SQL = _fit_feature_transform_sql()


def _encode_scoring_features_sql() -> str:
    num = settings.MODEL_NUMERIC_FEATURES
    cat = settings.MODEL_CATEGORICAL_FEATURES
    num_case = "CASE lay.source_column " + " ".join(
        f"WHEN '{c}' THEN sr.{c}::DOUBLE" for c in num) + " END"
    cat_case = "CASE lay.source_column " + " ".join(f"WHEN '{c}' THEN sr.{c}" for c in cat) + " END"
    return f"""
WITH lay AS ({FIT_FEATURE_TRANSFORM_SQL}),
     sr AS (SELECT * FROM scoring_requests),
     nv AS (SELECT sr.order_id, lay.slot, coalesce({num_case}, lay.numeric_fill) AS value
              FROM sr, lay WHERE lay.numeric_fill IS NOT NULL),
     cv AS (SELECT sr.order_id, lay.slot, 1.0 AS value
              FROM sr, lay
             WHERE lay.text_fill IS NOT NULL
               AND lay.feature_name = 'cat__' || lay.source_column || '_' || coalesce({cat_case}, lay.text_fill))
SELECT order_id, slot, value FROM nv WHERE value <> 0
UNION ALL
SELECT order_id, slot, value FROM cv
"""


ENCODE_SCORING_FEATURES_SQL = _encode_scoring_features_sql()
