"""What the estimates tell: when rooms were in use, and which inputs the models rely on."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from roomsense.functions.hashing import SPLIT_SEED
from roomsense.operators import mlp
from roomsense.operators.scoring import NETWORK, OUTPUTS, general_model, room_models
from roomsense.schemas import FEATURE_NAMES

OCCUPIED = 0.5  # rounds to one person
PAUSE = "5 minutes"


def _merged_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods of one group of ``keys`` joined where the next starts at most ``PAUSE`` after the last end."""
    in_order = Window.partitionBy(*keys).orderBy("period_start")
    last_end = F.max("period_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (last_end.isNull() | (F.col("period_start") > last_end + F.expr(f"INTERVAL {PAUSE}"))).cast("int")
    number = F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return periods.withColumn("begins", begins).withColumn("number", number).groupBy(*keys, "number").agg(
        F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"),
        F.sum("n_readings").alias("n_readings"), F.max("peak_people").alias("peak_people"),
        F.sum("people").alias("people")).drop("number")


def occupied_periods(estimates: DataFrame) -> DataFrame:
    """When each room was in use: runs of estimates of at least one person, pauses of up to five minutes included.

    ``estimates`` are rows of the prediction table; a room's own model counts
    before the general one.  Periods are built within each day first, so a busy
    room's readings spread over tasks and only its few periods come together.
    """
    people = F.coalesce(*[F.col(OUTPUTS[scope]) for scope in ("room", "general")])
    readings = estimates.select("room_id", F.to_date("datetime").alias("day"), F.col("datetime").alias("period_start"),
                                F.col("datetime").alias("period_end"), F.lit(1).cast("long").alias("n_readings"),
                                people.alias("peak_people"), people.alias("people")).where(F.col("people") >= OCCUPIED)
    return _merged_periods(_merged_periods(readings, "room_id", "day"), "room_id").select(
        "room_id", "period_start", "period_end", "n_readings", "peak_people",
        (F.col("people") / F.col("n_readings")).alias("avg_people"))


def with_next_inputs(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``other``: the ``inputs`` of the next row in a repeatable random order.

    The order is that of hashed ids within each group of ``keys``, and the last row
    is followed by the first.  It is cut into up to 65,536 parts by the hash's first
    digits, so also one large group is spread over tasks.
    """
    digest = F.md5(F.concat(F.lit(f"{SPLIT_SEED}:"), F.col("measurement_id").cast("string")))
    rows = rows.withColumn("_at", F.struct(digest, F.col("room_id"))).withColumn("_part", F.substring(digest, 1, 4))
    firsts = rows.groupBy(*keys, "_part").agg(F.min_by("inputs", "_at").alias("_first"))
    parts = Window.partitionBy(*keys).orderBy("_part")
    after = F.coalesce(F.lead("_first").over(parts),
                       F.first("_first").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = firsts.select(*keys, "_part", after.alias("_after"))
    following = F.lead("inputs").over(Window.partitionBy(*keys, "_part").orderBy("_at"))
    return rows.withColumn("_next", following).join(firsts, [*keys, "_part"]).withColumn(
        "other", F.coalesce("_next", "_after")).drop("_at", "_part", "_next", "_after")


@F.pandas_udf(ArrayType(DoubleType()))
def _squared_errors(inputs: pd.Series, others: pd.Series, labels: pd.Series, names: pd.Series, mean: pd.Series,
                    scale: pd.Series, sizes: pd.Series, weights: pd.Series) -> pd.Series:
    """Sums over a pack of rows: with all inputs as they are, then with each one taken from ``others``."""
    found = []
    for x, other, y, own, m, s, layers, w in zip(inputs, others, labels, names, mean, scale, sizes, weights):
        y = np.asarray(y, float)
        x, other = (np.asarray(values, float).reshape(len(y), -1) for values in (x, other))
        places, layers, w = [FEATURE_NAMES.index(name) for name in own], [int(n) for n in layers], np.asarray(w, float)

        def error(values: np.ndarray) -> float:
            return float(((y - mlp.forward(w, layers, mlp.standardise(values[:, places], m, s))) ** 2).sum())

        sums = [error(x)]
        for at in range(len(FEATURE_NAMES)):
            mixed = x.copy()
            mixed[:, at] = other[:, at]
            sums.append(error(mixed))
        found.append(sums)
    return pd.Series(found, dtype=object)


def feature_importance(test_rows: DataFrame, models: DataFrame) -> DataFrame:
    """Test error of the models in force, as they are and with one input shuffled at a time.

    One row per model with test rows and input.  The general model is tested on all
    ``test_rows``, a room's own on those of the room.  An input that a model relies
    on raises its error when shuffled.
    """
    rows = test_rows.select("room_id", "measurement_id", F.to_date("datetime").alias("day"), F.col("camera_value").cast("double"),
                            F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES]).alias("inputs"))

    def errors(scope: str) -> DataFrame:
        keys = ["room_id"] if scope == "room" else []
        packs = with_next_inputs(rows, *keys).groupBy("room_id", "day").agg(
            F.collect_list(F.struct("inputs", "other", "camera_value")).alias("row"))
        packs = packs.select("room_id", F.flatten("row.inputs").alias("inputs"), F.flatten("row.other").alias("others"),
                             F.col("row.camera_value").alias("labels"))
        if scope == "room":
            packs = packs.join(room_models(models).select("room_id", "model_id", *NETWORK), "room_id")
        else:
            packs = packs.drop("room_id").join(
                general_model(models).select(F.lit(None).cast("long").alias("room_id"), "model_id", *NETWORK))
        sums = packs.select("room_id", "model_id", F.size("labels").alias("n"),
                            _squared_errors("inputs", "others", "labels", *NETWORK).alias("sums"))
        means = [(F.sum(F.get("sums", F.lit(i))) / F.sum("n")) for i in range(len(FEATURE_NAMES) + 1)]
        shuffled = F.array(*[F.struct(F.lit(name).alias("feature"), mean.alias("shuffled_mse"))
                             for name, mean in zip(FEATURE_NAMES, means[1:])])
        return sums.groupBy("room_id", "model_id").agg(
            F.sum("n").alias("n_test"), means[0].alias("mse"), shuffled.alias("shuffled")).select(
            F.lit(scope).alias("scope"), "room_id", "model_id", "n_test", "mse", F.inline("shuffled"))

    return reduce(DataFrame.union, map(errors, OUTPUTS)).select(
        "scope", "room_id", "feature", "model_id", "n_test", "mse", "shuffled_mse")
