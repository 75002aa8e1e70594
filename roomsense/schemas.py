"""Fixed schemas of the stored tables and the model feature contract."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven model inputs, in the order the network consumes them.
FEATURE_NAMES = [
    "co2_value", "m3", "m2",
    "co2_change_30s", "co2_change_60s", "co2_change_300s", "co2_change_900s",
    "co2_change_30s_rel", "co2_change_60s_rel", "co2_change_300s_rel", "co2_change_900s_rel",
]

# Row lags (readings back) and the names they carry; the names assume one
# reading every ten seconds, which gaps in a series stretch.
LAGS = [(3, "30s"), (6, "60s"), (30, "300s"), (90, "900s")]
WARMUP_ROWS = max(k for k, _ in LAGS)

LAYER_SIZES = [11, 64, 32, 16, 1]

_S, _L, _I, _D, _F = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType()
_TS, _B = T.TimestampType(), T.BinaryType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEASUREMENTS = _struct(("measurement_id", _L), ("device_id", _S), ("type", _S),
                       ("datetime", _TS), ("value_json", _S))
MESSAGES = _struct(("message_id", _L), ("received_at", _TS), ("topic", _S), ("payload", _S))
CO2_SAMPLES = _struct(("device_id", _S), ("sampled_at", _TS), ("co2", _L))
ROOM_COLUMNS = ["room_id", "room_name", "co2_device_uuid", "camera_device_uuid", "m3", "m2",
                "start_measurements", "end_measurements"]
ROOMS = _struct(("room_id", _L), ("room_name", _S), ("co2_device_uuid", _S),
                ("camera_device_uuid", _S), ("m3", _D), ("m2", _D),
                ("start_measurements", _TS), ("end_measurements", _TS))
ROOM_EDITS = _struct(("edit_id", _L), ("edited_at", _TS), ("action", _S), ("room_id", _L),
                     ("room_name", _S), ("co2_device_uuid", _S), ("camera_device_uuid", _S),
                     ("m3", _D), ("m2", _D), ("start_measurements", _TS),
                     ("end_measurements", _TS))
FRAMES = _struct(("frame_id", _L), ("device_id", _S), ("captured_at", _TS), ("file_name", _S),
                 ("height", _I), ("width", _I), ("channels", _I), ("data", _B))
DETECTIONS = _struct(("frame_id", _L), ("class_id", _I), ("confidence", _F))
CLASSES = _struct(("class_id", _I), ("class_name", _S))
DEPTH_MAPS = _struct(("frame_id", _L), ("height", _I), ("width", _I),
                     ("depth", T.ArrayType(_F)))
MODELS = _struct(("model_id", _L), ("scope", _S), ("room_id", _L), ("trained_at", _TS),
                 ("feature_names", T.ArrayType(_S)), ("mean", T.ArrayType(_D)),
                 ("scale", T.ArrayType(_D)), ("layer_sizes", T.ArrayType(_I)),
                 ("weights", T.ArrayType(_D)))

TABLES = {
    "measurements": MEASUREMENTS, "messages": MESSAGES, "co2_samples": CO2_SAMPLES,
    "rooms": ROOMS, "room_edits": ROOM_EDITS, "frames": FRAMES, "detections": DETECTIONS,
    "classes": CLASSES, "depth_maps": DEPTH_MAPS, "models": MODELS,
}
