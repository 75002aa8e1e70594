"""Periods of use, importance of inputs and backfilled readings, against plain Python."""

import collections
import datetime as dt
import hashlib

import numpy as np
import pytest
from roomsense.operators import mlp
from roomsense.operators.occupancy import occupied_periods
from roomsense.plans import models
from roomsense.schemas import FEATURE_NAMES

MIDNIGHT = dt.datetime(2026, 3, 3)


def test_periods_go_on_over_pauses_and_midnight(spark):
    at = lambda minutes: MIDNIGHT + dt.timedelta(minutes=minutes)
    rows = [(1, at(-8), 1.0, 9.0), (1, at(-3), 3.0, 9.0), (1, at(-1), 0.4, 9.0), (1, at(2), None, 2.0),  # over midnight
            (1, at(7.01), 0.5, None), (1, at(30), 0.49, 5.0), (2, at(7), None, None), (2, at(0), 1.0, None),
            (2, at(0), 2.0, None)]
    table = spark.createDataFrame(rows, "room_id long, datetime timestamp, predicted_occupancy_room_specific double, "
                                        "predicted_occupancy_general double")
    assert sorted(map(tuple, occupied_periods(table).collect())) == [
        (1, at(-8), at(2), 3, 3.0, 2.0), (1, at(7.01), at(7.01), 1, 0.5, 0.5), (2, at(0), at(0), 2, 2.0, 1.5)]


def test_importance_equals_shuffling_by_hand(spark, sf0001):
    found = {(r.scope, r.room_id, r.feature): r for r in models.feature_importance(spark, sf0001).collect()}
    rows = [r for r in models._split_rows(spark, sf0001).collect() if r.is_test]
    order = lambda r: (hashlib.md5(f"42:{r.measurement_id}".encode()).hexdigest(), r.room_id)
    wanted = 0
    for model in models.model_load(spark, sf0001).collect():
        own = sorted([r for r in rows if model.scope == "general" or r.room_id == model.room_id], key=order)
        if not own:
            continue
        x = np.array([[r[c] for c in FEATURE_NAMES] for r in own], float)
        y = np.array([r.camera_value for r in own], float)
        places = [FEATURE_NAMES.index(c) for c in model.feature_names]

        def error(values):
            out = mlp.forward(np.array(model.weights), list(model.layer_sizes),
                              mlp.standardise(values[:, places], model["mean"], model.scale))
            return ((y - out) ** 2).mean()

        for k, feature in enumerate(FEATURE_NAMES):
            mixed = x.copy()
            mixed[:, k] = np.roll(x[:, k], -1)
            row = found[model.scope, model.room_id, feature]
            assert (row.model_id, row.n_test) == (model.model_id, len(own))
            assert (row.mse, row.shuffled_mse) == (pytest.approx(error(x)), pytest.approx(error(mixed)))
            wanted += 1
    assert wanted == len(found) > 0
