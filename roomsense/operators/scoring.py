"""Selecting saved models and scoring feature rows with them.

Rows are packed by room and day, so that a pack holds what one sensor sends in
a day.  Each pack is joined to its room's model and to the general one, and an
Arrow-batched function runs the network over the whole pack.  This works alike
for any number of rooms and models.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.operators import mlp
from roomsense.operators.training import scaler_stats
from roomsense.schemas import FEATURE_NAMES

MODEL_COLUMNS = ["model_id", "scope", "room_id", "trained_at", "feature_names", "mean", "scale",
                 "layer_sizes", "weights"]
NETWORK = ["feature_names", "mean", "scale", "layer_sizes", "weights"]
OUTPUTS = {"room": "predicted_occupancy_room_specific", "general": "predicted_occupancy_general"}


def model_load(models: DataFrame) -> DataFrame:
    """The model in force per (scope, room_id): newest trained_at, then larger model_id."""
    newest = F.max_by(F.struct(*MODEL_COLUMNS), F.struct("trained_at", "model_id"))
    return models.groupBy("scope", "room_id").agg(newest.alias("m")).select(
        *[F.col(f"m.{c}").alias(c) for c in MODEL_COLUMNS])


def general_model(models: DataFrame) -> DataFrame:
    g = models.where(F.col("scope") == "general")
    newest = F.max_by(F.struct(*MODEL_COLUMNS), F.struct("trained_at", "model_id"))
    return g.agg(newest.alias("m")).where(F.col("m").isNotNull()).select("m.*")


def room_models(models: DataFrame) -> DataFrame:
    return model_load(models.where((F.col("scope") == "room") & F.col("room_id").isNotNull()))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _network_outputs(inputs: pd.Series, zero_input: pd.Series, names: pd.Series, mean: pd.Series, scale: pd.Series,
                     sizes: pd.Series, weights: pd.Series) -> pd.Series:
    """One output per feature row of a pack; NULLs for a pack without a model."""
    packs = []
    for values, zero, own, m, s, layers, w in zip(inputs, zero_input, names, mean, scale, sizes, weights):
        x = np.asarray(values, float).reshape(-1, len(FEATURE_NAMES))
        if w is None:
            packs.append([None] * len(x))
            continue
        x = mlp.standardise(x[:, [FEATURE_NAMES.index(name) for name in own]], m, s)
        found = mlp.forward(np.asarray(w, float), [int(n) for n in layers], np.zeros_like(x) if zero else x)
        packs.append([None if np.isnan(value) else value for value in found])
    return pd.Series(packs, dtype=object)


def _outputs(model: str, zero_input: bool) -> Column:
    return _network_outputs("_inputs", F.lit(zero_input), *[F.col(f"{model}.{c}") for c in NETWORK])


def predict(rows: DataFrame, models: DataFrame, scopes: tuple[str, ...] = ("room", "general"),
            zero_input: bool = False) -> DataFrame:
    """``rows`` with the estimates of the models in force, one column for each of ``scopes``.

    Rows without a model get NULL.  With ``zero_input`` every row is scored as
    the all-zero standardised input, as happens when a scaler is refitted on a
    single row.
    """
    packs = rows.groupBy(F.col("room_id").alias("_room"), F.to_date("datetime").alias("_day")).agg(
        F.collect_list(F.struct(*rows.columns)).alias("_row"))
    inputs = F.transform("_row", lambda r: F.array(*[r[c].cast("double") for c in FEATURE_NAMES]))
    packs = packs.select("_room", "_row", F.flatten(inputs).alias("_inputs"))
    if "room" in scopes:
        own = room_models(models).select(F.col("room_id").alias("_room"), F.struct(*NETWORK).alias("_of_room"))
        packs = packs.join(own, "_room", "left")
    if "general" in scopes:
        # At most one row, so sending it to every task is safe.
        packs = packs.join(F.broadcast(general_model(models).select(F.struct(*NETWORK).alias("_of_general"))),
                           how="left")
    scored = packs.select("_row", *[_outputs(f"_of_{scope}", zero_input).alias(OUTPUTS[scope]) for scope in scopes])
    return scored.select(F.inline(F.arrays_zip("_row", *[OUTPUTS[scope] for scope in scopes]))).select(
        "_row.*", *[OUTPUTS[scope] for scope in scopes])


def predict_refit(rows: DataFrame, models: DataFrame) -> DataFrame:
    """:func:`predict` with features standardised over each room's ``rows``, not by the models' scalers."""
    fitted = scaler_stats(rows, "room_id").select("room_id", "mean", "scale")
    scaled = rows.join(fitted, "room_id").select(
        "room_id", "measurement_id", "datetime",
        *[((F.col(c) - F.get("mean", F.lit(i))) / F.get("scale", F.lit(i))).alias(c) for i, c in enumerate(FEATURE_NAMES)])
    unscaled = models.withColumns({"mean": F.transform("mean", lambda x: F.lit(0.0)),
                                   "scale": F.transform("scale", lambda x: F.lit(1.0))})
    return predict(scaled, unscaled)


def predict_as_of(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` with the estimates of the models that were in force at each row's time.

    A model is in force from its ``trained_at`` until the next one of its scope
    and room; of several trained at one time the largest ``model_id`` counts.
    Rows older than every model get NULL.
    """
    versions = models.groupBy("scope", "room_id", "trained_at").agg(F.max_by(F.struct(*NETWORK), "model_id").alias("network"))
    until = F.lead("trained_at").over(Window.partitionBy("scope", "room_id").orderBy("trained_at"))
    versions = versions.withColumn("until", until)
    # A day's pack is scored once by every version that was in force on that day.
    packs = rows.groupBy(F.col("room_id").alias("_room"), F.to_date("datetime").alias("_day")).agg(
        F.collect_list(F.struct(*rows.columns)).alias("_row"), F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))

    def estimates(scope: str) -> DataFrame:
        own = versions.where(F.col("scope") == scope).select(
            F.col("room_id").alias("_of"), "trained_at", "until", F.col("network").alias("_network"))
        in_force = (F.col("trained_at") <= F.col("_last")) & (F.col("until").isNull() | (F.col("until") > F.col("_first")))
        if scope == "room":
            in_force = in_force & (F.col("_of") == F.col("_room"))
        met = packs.join(own, in_force)
        at = lambda r: (r["datetime"] >= F.col("trained_at")) & (F.col("until").isNull() | (r["datetime"] < F.col("until")))
        met = met.withColumn("_row", F.filter("_row", at)).where(F.size("_row") > 0)
        inputs = F.transform("_row", lambda r: F.array(*[r[c].cast("double") for c in FEATURE_NAMES]))
        scored = met.withColumn("_inputs", F.flatten(inputs)).select(
            "_row", _network_outputs("_inputs", F.lit(False), *[F.col(f"_network.{c}") for c in NETWORK]).alias("_out"))
        return scored.select(F.inline(F.arrays_zip("_row", "_out"))).select(
            F.col("_row.room_id").alias("room_id"), F.col("_row.measurement_id").alias("measurement_id"),
            F.col("_out").alias(OUTPUTS[scope]))

    for scope in OUTPUTS:
        rows = rows.join(estimates(scope), ["room_id", "measurement_id"], "left")
    return rows
