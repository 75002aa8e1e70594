"""Streams against their batch results, over several micro-batches and a restart."""

import os
import tempfile
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F
from roomsense.operators import readings as rd
from roomsense.operators.features import scoring_features
from roomsense.operators.scoring import predict
from roomsense.plans import streams
from roomsense.sources.tables import Tables
from roomsense.streaming import state


def _chunked_copy(df, folder, parts, order):
    """Append ``df`` to ``folder`` as ``parts`` files in ``order`` so a file stream sees several batches."""
    ids = sorted(r[0] for r in df.select(order).collect())
    n = len(ids)
    for i in range(parts):
        lo, hi = ids[i * n // parts], ids[min((i + 1) * n // parts, n - 1)]
        cond = (F.col(order) >= lo) & ((F.col(order) < hi) if i < parts - 1 else F.lit(True))
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_stream_latest_reading_equals_batch(spark, sf001):
    got = {r.room_id: r.measurement_id for r in streams.stream_latest_reading(spark, sf001).collect()}
    t = Tables(spark, sf001)
    want = {r.room_id: r.measurement_id for r in rd.latest_reading(t.measurements, t.rooms).collect()}
    assert got == want


def test_stream_occupancy_equals_batch_without_late_rows(spark, sf001):
    got = streams.stream_occupancy(spark, sf001)
    t = Tables(spark, sf001)
    from roomsense.streaming.state import room_co2_stream_rows
    rows = room_co2_stream_rows(t.measurements, t.rooms).toPandas().sort_values("measurement_id")
    keep = []
    for _, g in rows.groupby("room_id"):
        high = None
        for r in g.itertuples():
            late = high is not None and (high - r.datetime).total_seconds() > 600
            if not late:
                keep.append(r.measurement_id)
                high = r.datetime if high is None else max(high, r.datetime)
    kept_ids = set(keep)
    m = t.measurements.where(F.col("measurement_id").isin(list(kept_ids)))
    batch = predict(scoring_features(m, t.rooms), t.models)
    want = {(r.room_id, r.measurement_id): r.predicted_occupancy_general for r in batch.collect()}
    have = {(r.room_id, r.measurement_id): r.predicted_occupancy_general for r in got.collect()}
    assert set(have) == set(want)
    assert all(abs(have[k] - want[k]) < 1e-9 for k in have)


def test_changes_of_several_batches_merge_to_the_batch_result(spark, sf0001):
    run = tempfile.mkdtemp(prefix="roomsense-stream-")
    measured = Tables(spark, sf0001).measurements
    _chunked_copy(measured, os.path.join(run, "store"), 7, "measurement_id")
    stream = state.measurement_stream(spark, os.path.join(run, "store"), max_files_per_trigger=1)
    got = streams.kept_current(state.device_presence(stream), run, ["type", "device_id"], merge_every=3)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, state.device_presence(measured).collect()))
    # Merged batches took the place of the three before each.
    assert len([name for name in os.listdir(os.path.join(run, "out")) if name.startswith("batch=")]) == 4


def test_a_long_history_leaves_the_occupancy_state_in_portions():
    n = 2 * state.PORTION + 5
    held = SimpleNamespace(exists=False, update=lambda kept: None)
    readings = pd.DataFrame({"room_id": 1, "measurement_id": range(n), "datetime": pd.to_datetime(range(n), unit="s"),
                             "co2_value": 400.0, "is_end": False})
    parts = list(state._occupancy_step(0)((1,), iter([readings[:100], readings[100:]]), held))
    assert [len(part) for part in parts] == [state.PORTION, state.PORTION, 5]
    assert pd.concat(parts)["n"].tolist() == list(range(n))
