"""Scoring with saved models against a forward pass written out by hand."""

import datetime as dt

import numpy as np
import pytest

from roomsense.operators.scoring import predict
from roomsense.schemas import FEATURE_NAMES

SIZES = [11, 3, 1]


def by_hand(model, x):
    x = [(x[FEATURE_NAMES.index(n)] - m) / s for n, m, s in zip(model["feature_names"], model["mean"], model["scale"])]
    w = model["weights"]
    hidden = [max(0.0, sum(x[i] * w[3 * i + j] for i in range(11)) + w[33 + j]) for j in range(3)]
    return sum(h * w[36 + j] for j, h in enumerate(hidden)) + w[39]


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(4)
    day = dt.datetime(2026, 3, 2)

    def model(number, scope, room, days=0):
        return {"model_id": number, "scope": scope, "room_id": room, "trained_at": day + dt.timedelta(days=days),
                "feature_names": list(rng.permutation(FEATURE_NAMES).tolist()), "mean": rng.normal(size=11).tolist(),
                "scale": rng.uniform(1, 2, 11).tolist(), "layer_sizes": SIZES, "weights": rng.normal(size=40).tolist()}

    models = [model(1, "general", None), model(2, "general", None, 1), model(3, "room", 1), model(4, "room", 1),
              model(5, "room", 2)]
    rows = [(room, 10 * room + k, day + dt.timedelta(hours=9 * k), *rng.normal(size=11).tolist())
            for room in (1, 2, 3) for k in range(6)]
    schema = ("model_id long, scope string, room_id long, trained_at timestamp, feature_names array<string>, "
              "mean array<double>, scale array<double>, layer_sizes array<int>, weights array<double>")
    features = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    return (models, rows, spark.createDataFrame(models, schema),
            spark.createDataFrame(rows, f"room_id long, measurement_id long, datetime timestamp, {features}"))


def test_newest_models_score_every_row(tables):
    models, rows, saved, features = tables
    found = {r.measurement_id: r for r in predict(features, saved).collect()}
    assert len(found) == len(rows)
    for room, number, _, *x in rows:
        assert found[number].predicted_occupancy_general == pytest.approx(by_hand(models[1], x))
        own = {1: models[3], 2: models[4]}.get(room)
        assert found[number].predicted_occupancy_room_specific == (own and pytest.approx(by_hand(own, x)))


def test_rows_stay_without_any_model(tables):
    _, rows, saved, features = tables
    found = predict(features, saved.limit(0)).collect()
    assert len(found) == len(rows) and all(r.predicted_occupancy_general is None for r in found)
