"""Jobs that store their results, run over the small tables and read back, against plain Python."""

import datetime as dt
import hashlib

import numpy as np
import pytest

from roomsense.operators import features as fe
from roomsense.operators.scoring import model_load, predict, predict_as_of
from roomsense.plans import models, readings, rooms, streams
from roomsense.schemas import FEATURE_NAMES, MODELS, ROOMS
from roomsense.sources.store import append_new, run_folder
from roomsense.sources.tables import Tables

DAY = dt.datetime(2026, 3, 2)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_rejects_are_stored_once(spark):
    path = run_folder(spark, "rejects")
    rejects = spark.createDataFrame([(1, "topic"), (1, "topic"), (2, "payload")], "message_id long, reason string")
    for _ in range(2):
        append_new(rejects, path, "message_id")
    assert rows_of(spark.read.parquet(path)) == [(1, "topic"), (2, "payload")]


def test_readings_meet_the_lowest_of_many_overlapping_rooms(spark):
    rng = np.random.default_rng(4)
    at = lambda seconds: DAY + dt.timedelta(seconds=int(seconds))
    spans = [(int(i), *sorted(rng.integers(0, 900_000, 2))) for i in rng.permutation(300)]
    spans += [(300, 5, 5), (301, 400_000, 250_000_000_000), (302, 10, 3)]
    table = spark.createDataFrame([(i, f"r{i}", None, None, 1.0, 1.0, at(a), at(b)) for i, a, b in spans], ROOMS)
    times = [*rng.integers(0, 1_000_000, 500).tolist(), *[s for _, a, b in spans[:50] for s in (a, b)], 5]
    measured = spark.createDataFrame([(k, at(s)) for k, s in enumerate(times)], "measurement_id long, datetime timestamp")
    found = {r.measurement_id: r.room_id for r in fe.room_by_time(measured, table, measured).collect()}
    wanted = {k: min((i for i, a, b in spans if a <= s <= b), default=None) for k, s in enumerate(times)}
    assert found == {k: i for k, i in wanted.items() if i is not None}


@pytest.fixture(scope="module")
def feature_rows(spark):
    rng = np.random.default_rng(7)
    rows = [(room, k, DAY + dt.timedelta(hours=k), *rng.normal(size=11).tolist(), float(rng.integers(0, 9)), k % 5 == 0)
            for room in (1, 2) for k in range(60)]
    return spark.createDataFrame(rows, "room_id long, measurement_id long, datetime timestamp, "
                                 + ", ".join(f"{c} double" for c in FEATURE_NAMES) + ", camera_value double, is_test boolean")


def saved_model(number, scope, room, hours, weight):
    """A made-up network of one layer whose output is ``weight``."""
    return (number, scope, room, DAY + dt.timedelta(hours=hours), FEATURE_NAMES, [0.0] * 11, [1.0] * 11, [11, 1],
            [0.0] * 11 + [float(weight)])


def test_backtest_uses_the_models_in_force(spark, feature_rows):
    saved = spark.createDataFrame([
        saved_model(1, "general", None, 10, 1), saved_model(2, "general", None, 30, 2), saved_model(3, "general", None, 30, 3),
        saved_model(4, "room", 1, 20, 4), saved_model(5, "general", None, 1000, 5)], MODELS)
    for r in predict_as_of(feature_rows, saved).collect():
        hour = r.measurement_id
        assert r.predicted_occupancy_general == (None if hour < 10 else 1 if hour < 30 else 3)
        assert r.predicted_occupancy_room_specific == (4 if r.room_id == 1 and hour >= 20 else None)


def test_rooms_are_held_out_by_fold(spark, sf0001):
    rows = models.unseen_room_error(spark, sf0001, epochs=2, local_epochs=2).collect()
    counts = {r.room_id: r["count"] for r in fe.training_set(
        Tables(spark, sf0001).measurements, Tables(spark, sf0001).rooms).groupBy("room_id").count().collect()}
    folds = {i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 5 for i in counts}
    for r in rows:
        assert (r.fold, r.n_test) == (folds[r.room_id], counts[r.room_id])
        assert r.n_train == sum(n for i, n in counts.items() if folds[i] != r.fold)


def test_late_readings_are_behind_the_newest_before_them(spark, sf0001):
    late = streams.stream_late_readings(spark, sf0001)
    wanted, newest = [], {}
    t = Tables(spark, sf0001)
    series = fe.co2_series(t.measurements, t.rooms, None).orderBy("measurement_id").collect()
    for r in series:
        before = newest.get(r.room_id)
        if before and r.datetime < before - dt.timedelta(minutes=10):
            wanted.append((r.room_id, r.measurement_id, r.datetime, r.co2_value, before, (before - r.datetime).total_seconds()))
        newest[r.room_id] = max(before or r.datetime, r.datetime)
    assert rows_of(late) == sorted(wanted, key=str) and wanted


def test_measurement_page_of_chosen_rooms(spark, odd):
    ids = sorted(r[0] for r in Tables(spark, odd).rooms.select("room_id").collect())
    page = readings.room_measurement_page(spark, odd, [ids[0], ids[1], ids[1], -5])
    alone = [readings.room_measurement_page(spark, odd, [i]) for i in ids[:2]]
    assert rows_of(page) == sorted(rows_of(alone[0]) + rows_of(alone[1]), key=str)
    assert rows_of(readings.room_measurement_page(spark, odd)) == rows_of(alone[0])
    assert all(r.label == f"{r.device_id} - {r.type}" for r in page.limit(50).collect())


def test_refitted_scaler_of_a_single_row_gives_a_zero_input(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = fe.latest_features(fe.scoring_features(t.measurements, t.rooms))
    from roomsense.operators.scoring import predict_refit
    own = ["room_id", "predicted_occupancy_room_specific", "predicted_occupancy_general"]
    assert rows_of(predict_refit(rows, t.models), *own) == rows_of(predict(rows, t.models, zero_input=True), *own)
