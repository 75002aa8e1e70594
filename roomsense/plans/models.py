"""Model jobs: scalers, training, saved-model selection, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.functions.hashing import hash_number, is_test_row
from roomsense.operators import features as fe
from roomsense.operators import occupancy as oc
from roomsense.operators import readings as rd
from roomsense.operators import scoring as sc
from roomsense.operators import training as tr
from roomsense.operators.rooms import chosen_rooms
from roomsense.schemas import MODELS
from roomsense.sources.store import path_exists, run_folder, stored_table
from roomsense.sources.tables import Tables

ROOM_FOLDS = 5
PREDICTION_COLUMNS = ["room_id", "measurement_id", "datetime", "co2_value", "predicted_occupancy_room_specific",
                      "predicted_occupancy_general"]
MODEL_OUTPUT = ["scope", "room_id", "feature_names", "mean", "scale", "layer_sizes", "weights"]


def _split_rows(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return fe.training_set(t.measurements, t.rooms).withColumn("is_test", is_test_row())


def _training_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows``, stored: training reads them several times."""
    return stored_table(rows, run_folder(spark, "training-rows"))


def standard_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Feature standardisation fitted on the training split, general and per room."""
    return tr.standard_scale(_split_rows(spark, tables))


def _trained(spark: SparkSession, tables: str, scope: str, models_path: str | None, **options) -> DataFrame:
    models, _ = tr.train_models(_training_rows(spark, _split_rows(spark, tables)), **options)
    models = models.where(F.col("scope") == scope)
    save_models(models, models_path or run_folder(spark, "models"))
    return models.select(*MODEL_OUTPUT)


def train_general_model(spark: SparkSession, tables: str, models_path: str | None = None, **options) -> DataFrame:
    """The general occupancy regressor trained on all rooms' training rows, appended to ``models_path``."""
    return _trained(spark, tables, "general", models_path, **options)


def train_room_models(spark: SparkSession, tables: str, models_path: str | None = None, **options) -> DataFrame:
    """One occupancy regressor per room with training rows, appended to ``models_path``."""
    return _trained(spark, tables, "room", models_path, **options)


def training_history(spark: SparkSession, tables: str, **options) -> DataFrame:
    """Training and test loss after every epoch of the general and every room model."""
    return tr.train_models(_training_rows(spark, _split_rows(spark, tables)), history=True, **options)[1]


def save_models(models: DataFrame, models_path: str) -> None:
    """Append trained models, with scaler and a training time, to the models table.

    New ids continue after the largest stored id.
    """
    spark = models.sparkSession
    last = 0
    if path_exists(spark, models_path):
        last = spark.read.schema(MODELS).parquet(models_path).agg(F.max("model_id")).first()[0] or 0
    keyed = models.withColumn("key", F.coalesce("room_id", F.lit(-1)))
    # One row a model, without its weights, so numbering them is cheap in one task.
    number = last + F.row_number().over(Window.orderBy("scope", "key"))
    ids = keyed.select("scope", "key", number.cast("long").alias("model_id"))
    keyed.join(ids, ["scope", "key"]).withColumn("trained_at", F.current_timestamp()).select(
        *[F.col(c).cast(MODELS[c].dataType) for c in MODELS.fieldNames()]).write.mode("append").parquet(models_path)


def model_refresh(spark: SparkSession, tables: str, out: str | None = None, **options) -> DataFrame:
    """Retrain all models from current data and report their test error.

    Writes the training set to ``<out>/training_set`` and appends the models to
    ``<out>/models``; without ``out`` both go to a fresh folder.
    """
    out = out or run_folder(spark, "model-refresh")
    split = stored_table(_split_rows(spark, tables), f"{out}/training_set", mode="overwrite")
    models, _ = tr.train_models(split, **options)
    save_models(models, f"{out}/models")
    return models.select("scope", "room_id", "n_train", "n_test", "test_mse")


def retrain_chosen_rooms(spark: SparkSession, tables: str, room_ids: list[int] | None = None,
                         models_path: str | None = None, **options) -> DataFrame:
    """Retrain and save the models of chosen rooms (default: the one with the smallest id).

    All other models stay in force.  Unknown rooms and rooms without training rows
    give nothing.
    """
    t = Tables(spark, tables)
    rows = _training_rows(spark, fe.training_set(t.measurements, chosen_rooms(t.rooms, room_ids)).withColumn(
        "is_test", is_test_row())).withColumn("model_key", F.col("room_id"))
    models = tr.fit_networks(rows, **options)[0].withColumnRenamed("model_key", "room_id")
    save_models(models.withColumn("scope", F.lit("room")), models_path or run_folder(spark, "models"))
    return models.select("room_id", "n_train", "n_test", *MODEL_OUTPUT[2:], "test_mse")


def unseen_room_error(spark: SparkSession, tables: str, folds: int = ROOM_FOLDS, **options) -> DataFrame:
    """How far off the general model is in rooms that it never saw.

    Rooms are dealt into folds; each fold's network trains on all rooms of the
    others, all folds in one job, and is measured on every room of its own.
    """
    t = Tables(spark, tables)
    fold = hash_number("room_id", folds)
    rows = stored_table(fe.training_set(t.measurements, t.rooms).withColumn("fold", fold), run_folder(spark, "all-rows"))
    keyed = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(folds - 1).cast("long"))).alias("model_key")
                        ).withColumn("is_test", F.col("fold") == F.col("model_key"))
    models = tr.fit_networks(keyed, **options)[0]
    labels = keyed.where("not is_test").groupBy("model_key").agg(F.avg("camera_value").alias("mean_label"))
    rooms = rows.select("room_id", F.col("fold").cast("long").alias("model_key")).distinct().join(models, "model_key").join(
        labels, "model_key")
    own = rooms.select(F.lit(0).cast("long").alias("model_id"), F.lit("room").alias("scope"), "room_id",
                       F.current_timestamp().alias("trained_at"), "feature_names", "mean", "scale", "layer_sizes", "weights")
    scored = sc.predict(rows, own, scopes=("room",)).join(rooms.select("room_id", "mean_label"), "room_id")
    errors = scored.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("camera_value") - F.col("predicted_occupancy_room_specific")) ** 2).alias("test_mse"),
        F.avg((F.col("camera_value") - F.col("mean_label")) ** 2).alias("baseline_mse"))
    return errors.join(rooms, "room_id").select(
        "room_id", F.col("model_key").cast("int").alias("fold"), "n_train", F.col("n_rows").alias("n_test"), "mean", "scale",
        "weights", errors.test_mse, "baseline_mse")


def model_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """How far off each room's live estimates were, with the models in force at each reading."""
    t = Tables(spark, tables)
    rows = stored_table(fe.training_set(t.measurements, t.rooms), run_folder(spark, "all-rows"))
    scored = sc.predict_as_of(rows, t.models)
    error = lambda scope: (F.col("camera_value") - F.col(sc.OUTPUTS[scope])) ** 2
    return scored.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(sc.OUTPUTS["general"]).alias("n_general"),
        F.avg(error("general")).alias("mse_general"), F.count(sc.OUTPUTS["room"]).alias("n_room"),
        F.avg(error("room")).alias("mse_room"))


def model_load(spark: SparkSession, tables: str) -> DataFrame:
    """The saved model in force per scope and room."""
    return sc.model_load(Tables(spark, tables).models)


def _scored_features(spark: SparkSession, tables: str, **kw) -> DataFrame:
    t = Tables(spark, tables)
    return sc.predict(fe.scoring_features(t.measurements, t.rooms), t.models, **kw)


def predict_general(spark: SparkSession, tables: str) -> DataFrame:
    """Every room's feature history scored with the general model."""
    return _scored_features(spark, tables, scopes=("general",)).select(
        "room_id", "measurement_id", "datetime", "predicted_occupancy_general")


def predict_room(spark: SparkSession, tables: str) -> DataFrame:
    """Every room's feature history scored with its own room model."""
    return _scored_features(spark, tables, scopes=("room",)).select(
        "room_id", "measurement_id", "datetime", "predicted_occupancy_room_specific")


def prediction_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Both models' estimates side by side for every scored reading."""
    return _scored_features(spark, tables).select(
        "room_id", "measurement_id", "datetime", "predicted_occupancy_room_specific",
        "predicted_occupancy_general")


def estimates(measurements: DataFrame, rooms: DataFrame, models: DataFrame) -> DataFrame:
    """Both models' estimates for all feature rows of ``rooms``: the rows of the prediction table."""
    return sc.predict(fe.scoring_features(measurements, rooms), models).select(*PREDICTION_COLUMNS)


def prediction_history(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The prediction table a dashboard reads, written to ``out`` by room.

    Earlier rows of the same rooms are replaced.
    """
    out = out or run_folder(spark, "predictions")
    t = Tables(spark, tables)
    scored = estimates(t.measurements, t.rooms, t.models)
    (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("room_id").parquet(out))
    return spark.read.schema(scored.schema).parquet(out).select(*PREDICTION_COLUMNS)


def occupied_periods(spark: SparkSession, tables: str) -> DataFrame:
    """When each room was in use and by how many people, judged from CO2 alone."""
    t = Tables(spark, tables)
    return oc.occupied_periods(estimates(t.measurements, t.rooms, t.models))


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """How much each model's test error changes when one of its inputs is shuffled."""
    rows = stored_table(_split_rows(spark, tables).where("is_test"), run_folder(spark, "test-rows"))
    return oc.feature_importance(rows, Tables(spark, tables).models)


def prediction_history_refit(spark: SparkSession, tables: str) -> DataFrame:
    """Every room's history scored with features standardised over the room's own rows.

    The scalers saved with the models are left out.
    """
    t = Tables(spark, tables)
    return sc.predict_refit(fe.scoring_features(t.measurements, t.rooms), t.models).select(
        "room_id", "measurement_id", "datetime", "predicted_occupancy_room_specific", "predicted_occupancy_general")


def live_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Each room's newest reading and both estimates from its newest complete feature row."""
    t = Tables(spark, tables)
    latest = rd.latest_reading(t.measurements, t.rooms)
    feats = fe.latest_features(fe.scoring_features(t.measurements, t.rooms))
    scored = sc.predict(feats, t.models).select(
        "room_id", F.col("measurement_id").alias("feature_id"),
        "predicted_occupancy_room_specific", "predicted_occupancy_general")
    return latest.join(scored, "room_id", "left").select(
        "room_id", F.col("measurement_id").alias("reading_id"), F.col("datetime").alias("co2_datetime"),
        "co2_value", "feature_id", "predicted_occupancy_room_specific", "predicted_occupancy_general")


def live_prediction_refit(spark: SparkSession, tables: str) -> DataFrame:
    """The live estimate with the scaler refitted on the single newest row (all-zero input)."""
    t = Tables(spark, tables)
    feats = fe.latest_features(fe.scoring_features(t.measurements, t.rooms))
    return sc.predict(feats, t.models, zero_input=True).select(
        "room_id", F.col("measurement_id").alias("feature_id"),
        "predicted_occupancy_room_specific", "predicted_occupancy_general")


def _scored_test_rows(spark: SparkSession, tables: str, **kw) -> DataFrame:
    return sc.predict(_split_rows(spark, tables).where("is_test"), Tables(spark, tables).models, **kw)


def evaluate_mse(spark: SparkSession, tables: str) -> DataFrame:
    """Test-split mean squared error of the general and every room model in force."""
    t = Tables(spark, tables)
    s = _scored_test_rows(spark, tables)
    gm = sc.general_model(t.models).select("model_id")
    rm = sc.room_models(t.models).select("room_id", "model_id")
    gen = (s.agg(F.count(F.lit(1)).alias("n_test"),
                 F.avg((F.col("camera_value") - F.col("predicted_occupancy_general")) ** 2).alias("mse"))
           .where(F.col("n_test") > 0)
           .select(F.lit("general").alias("scope"), F.lit(None).cast("long").alias("room_id"),
                   gm.scalar().alias("model_id"), "n_test", "mse")
           .where(F.col("model_id").isNotNull()))
    room = (s.where(F.col("predicted_occupancy_room_specific").isNotNull())
            .groupBy("room_id")
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.avg((F.col("camera_value") - F.col("predicted_occupancy_room_specific")) ** 2).alias("mse"))
            .join(rm, "room_id")
            .select(F.lit("room").alias("scope"), "room_id", "model_id", "n_test", "mse"))
    return gen.unionByName(room)


def actual_vs_predicted(spark: SparkSession, tables: str) -> DataFrame:
    """Every test row's camera count beside the general model's estimate."""
    s = _scored_test_rows(spark, tables, scopes=("general",))
    return s.select("room_id", "measurement_id", F.col("camera_value").alias("actual"),
                    F.col("predicted_occupancy_general").alias("predicted"))


def prediction_error_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mean absolute error of both models per room on labelled readings."""
    s = sc.predict(_split_rows(spark, tables), Tables(spark, tables).models)
    return (s.groupBy("room_id", F.to_date("datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(F.col("camera_value") - F.col("predicted_occupancy_room_specific"))).alias("mae_room"),
                 F.avg(F.abs(F.col("camera_value") - F.col("predicted_occupancy_general"))).alias("mae_general")))


