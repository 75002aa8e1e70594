"""Ingest, publishing, late messages and the room change log against plain Python."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F
from roomsense.operators import rooms as ro
from roomsense.sources.tables import Tables

T0 = dt.datetime(2026, 3, 2)


def _python_edits(rooms: pd.DataFrame, edits: pd.DataFrame):
    cur = {r.room_id: r._asdict() for r in rooms.itertuples(index=False)}
    fields = ["room_name", "co2_device_uuid", "camera_device_uuid", "m3", "m2",
              "start_measurements", "end_measurements"]
    for e in edits.sort_values(["edited_at", "edit_id"]).itertuples(index=False):
        e = e._asdict()
        if e["action"] == "insert":
            need = [e[c] for c in ["room_name", "m3", "m2", "start_measurements", "end_measurements"]]
            if e["room_id"] not in cur and all(pd.notna(x) for x in need) and e["m3"] >= 0 and e["m2"] >= 0:
                cur[e["room_id"]] = {"room_id": e["room_id"], **{c: e[c] for c in fields}}
        elif e["action"] == "update" and e["room_id"] in cur:
            new = dict(cur[e["room_id"]])
            for c in fields:
                if pd.notna(e[c]):
                    new[c] = e[c]
            if new["m3"] >= 0 and new["m2"] >= 0:
                cur[e["room_id"]] = new
        elif e["action"] == "delete":
            cur.pop(e["room_id"], None)
    return cur


def test_room_edit_fold_matches_sequential_apply(spark, sf001, odd):
    for base in (sf001, odd):
        t = Tables(spark, base)
        want = _python_edits(t.rooms.toPandas(), t.room_edits.toPandas())
        got = {r.room_id: r.asDict() for r in ro.room_edits_apply(t.rooms, t.room_edits).collect()}
        assert set(got) == set(want)
        for k in got:
            for c in ["room_name", "co2_device_uuid", "m3", "m2"]:
                a, b = got[k][c], want[k][c]
                assert a == b or (a is None and pd.isna(b)), (k, c, a, b)


def test_room_delete_keeps_unknown(spark, odd):
    t = Tables(spark, odd)
    ids = {r.room_id for r in t.room_edits.where(F.col("action") == "delete").collect()}
    got = {r.room_id for r in ro.room_delete(t.rooms, t.room_edits).collect()}
    assert got == {r.room_id for r in t.rooms.collect()} - ids
