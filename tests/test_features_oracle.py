"""Feature queries against independent DuckDB statements over the stored tables."""

import pytest

from helpers import assert_same, duck
from roomsense.plans import features


@pytest.mark.parametrize("name,sql", [
    ("asof_nearest_join", "NEAREST_CAMERA_COUNT_SQL"),
    ("training_set", "LABELLED_FEATURES_SQL"),
    ("scoring_features", "SCORING_FEATURES_SQL"),
    ("co2_change", "CO2_CHANGE_SQL"),
    ("training_set_literal", "LITERAL_TRAINING_ROWS_SQL"),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_query_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(features, name)(spark, base), duck(base), getattr(features, sql))


def test_warmup_rows(spark):
    # v[i] = 400 + i: 90 rows give no complete row, 91 rows give one.
    import datetime as dt
    from roomsense.operators.features import add_changes
    t0 = dt.datetime(2026, 3, 2)
    for n, want in [(90, 0), (91, 1)]:
        rows = [(1, i, t0 + dt.timedelta(seconds=10 * i), 400.0 + i) for i in range(n)]
        df = spark.createDataFrame(rows, "room_id long, measurement_id long, datetime timestamp, co2_value double")
        out = add_changes(df, ["room_id"], chunk_rows=120).where("co2_change_900s is not null").collect()
        assert len(out) == want
        if want:
            r = out[0]
            assert (r.co2_change_30s, r.co2_change_60s, r.co2_change_300s, r.co2_change_900s) == (3, 6, 30, 90)
            assert abs(r.co2_change_900s_rel - 0.225) < 1e-12
