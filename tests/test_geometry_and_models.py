"""Geometry against brute force; the network against finite differences and a planted signal."""

import numpy as np
import pandas as pd

from roomsense.operators import geometry as geo
from roomsense.operators import mlp
from roomsense.sources.tables import Tables


def test_back_projection_example(spark):
    # One pixel at column 3, row 1 of a 2 x 4 map, depth 2, centre (2, 2).
    d = [0.0] * 8
    d[1 * 4 + 3] = 2.0
    df = spark.createDataFrame([(1, 2, 4, d)], "frame_id long, height int, width int, depth array<float>")
    p = {r.point_id: r for r in geo.depth_to_points(df, f=1, cx=2, cy=2, pixel_size=1, depth_scale=1).collect()}
    assert (p[7].x, p[7].y, p[7].z) == (2.0, -2.0, 2.0)


def test_downsample_shapes(spark):
    df = spark.createDataFrame([(1, 3, 5, [float(i) for i in range(15)]), (2, 2, 2, [1.0])],
                               "frame_id long, height int, width int, depth array<float>")
    rows = geo.depth_downsample(df, 2).collect()
    assert len(rows) == 1
    assert (rows[0].height, rows[0].width, list(rows[0].depth)) == (2, 3, [0.0, 2.0, 4.0, 10.0, 12.0, 14.0])


def test_unit_cube_diameter(spark):
    pts = [(1, i, float(x), float(y), float(z)) for i, (x, y, z) in enumerate(
        [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (1, 0, 1), (0, 1, 1), (1, 1, 1), (0.5, 0.5, 0.5)])]
    df = spark.createDataFrame(pts, "frame_id long, point_id long, x double, y double, z double")
    r = geo.point_cloud_diameter(df).collect()[0]
    assert abs(r.max_distance - np.sqrt(3)) < 1e-12 and (r.point_a, r.point_b) == (0, 7)


def test_diameter_matches_brute_force(spark, odd, sf001):
    for base in (odd, sf001):
        pts = geo.depth_to_points(Tables(spark, base).depth_maps)
        got = {r.frame_id: r for r in geo.point_cloud_diameter(pts).collect()}
        approx = {r.frame_id: r for r in geo.point_cloud_diameter(pts, tolerance=0.01).collect()}
        pdf = pts.toPandas()
        for fid, g in pdf.groupby("frame_id"):
            if len(g) < 2:
                assert fid not in got
                continue
            P, ids = g[["x", "y", "z"]].to_numpy(), g["point_id"].to_numpy()
            d2 = ((P[:, None, :] - P[None, :, :]) ** 2).sum(-1)
            iu = np.triu_indices(len(P), 1)
            best = d2[iu].max()
            pairs = sorted((min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in zip(*iu) if d2[i, j] == best)
            assert (got[fid].point_a, got[fid].point_b) == pairs[0]
            assert abs(got[fid].max_distance - np.sqrt(best)) <= 1e-12 * max(1.0, np.sqrt(best))
            assert 0.99 * np.sqrt(best) <= approx[fid].max_distance <= np.sqrt(best) * (1 + 1e-12)


def test_gradient_matches_finite_differences():
    sizes = [11, 64, 32, 16, 1]
    rng = np.random.default_rng(0)
    w = mlp.glorot_init(sizes, 1)
    x, y = rng.normal(size=(20, 11)), rng.normal(size=20)
    _, g = mlp.loss_and_grad(w, sizes, x, y)
    for i in rng.choice(len(w), 25, replace=False):
        e = np.zeros_like(w)
        e[i] = 1e-6
        num = (mlp.loss_and_grad(w + e, sizes, x, y)[0] - mlp.loss_and_grad(w - e, sizes, x, y)[0]) / 2e-6
        assert abs(num - g[i]) < 1e-5 * max(1.0, abs(num))


def test_networks_side_by_side_train_like_single_ones():
    sizes, rng = [11, 64, 32, 16, 1], np.random.default_rng(3)
    counts = [100, 64, 33, 5, 0]
    xs, ys = [rng.normal(size=(n, 11)) for n in counts], [rng.normal(size=n) for n in counts]
    start = np.stack([mlp.glorot_init(sizes, k) for k in range(len(counts))])
    w, m, v, t = start.copy(), np.zeros_like(start), np.zeros_like(start), np.zeros(len(counts), int)
    losses = mlp.adam_epoch(w, m, v, t, sizes, xs, ys, [np.random.default_rng(k) for k in range(len(counts))], dropout=False)
    for k, n in enumerate(counts):
        own, first, second, total = start[k], 0.0, 0.0, 0.0
        order = np.random.default_rng(k).permutation(n)
        for step, at in enumerate(range(0, n, 32), 1):
            rows = order[at:at + 32]
            loss, g = mlp.loss_and_grad(own, sizes, xs[k][rows], ys[k][rows])
            total += loss * len(rows)
            first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
            own = own - 0.001 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-7 / np.sqrt(1 - 0.999 ** step))
        assert t[k] == -(-n // 32) and abs(losses[k] - total) < 1e-9 and np.abs(w[k] - own).max() < 1e-12


def test_forward_layout_kernel_then_bias():
    sizes = [2, 1]
    w = np.array([2.0, 3.0, 0.5])  # kernel rows by input, then the bias
    assert mlp.forward(w, sizes, np.array([[1.0, 1.0]]))[0] == 5.5
    assert mlp.n_params([11, 64, 32, 16, 1]) == 3393


def test_points_along_directions_are_nearly_farthest(spark, odd, sf001):
    for base in (odd, sf001):
        maps = Tables(spark, base).depth_maps
        exact = {r.frame_id: r.max_distance for r in geo.point_cloud_diameter(geo.depth_to_points(maps)).collect()}
        place = {(r.frame_id, r.point_id): np.array([r.x, r.y, r.z]) for r in geo.depth_to_points(maps).collect()}
        found = geo.farthest_points_approx(maps).collect()
        assert {r.frame_id for r in found} == set(exact)
        for r in found:
            assert r.point_a < r.point_b
            apart = np.linalg.norm(place[r.frame_id, r.point_a] - place[r.frame_id, r.point_b])
            assert abs(apart - r.max_distance) < 1e-12 and 0.99 * exact[r.frame_id] <= apart <= exact[r.frame_id] * (1 + 1e-9)


def test_equal_points_and_single_ones(spark):
    nan = float("nan")
    maps = spark.createDataFrame([(1, 2, 2, [0.0] * 4), (2, 1, 3, [nan, 2.0, nan]), (3, 1, 2, None), (4, 2, 2, [1.0])],
                                 "frame_id long, height int, width int, depth array<float>")
    assert [tuple(r) for r in geo.farthest_points_approx(maps).collect()] == [(1, 0.0, 0, 1)]


def test_directions_come_near_every_line():
    lines = np.random.default_rng(1).normal(size=(20_000, 3))
    lines /= np.linalg.norm(lines, axis=1, keepdims=True)
    for tolerance in (0.1, 0.01, 0.003):
        assert np.abs(lines @ geo.directions(tolerance)).max(axis=1).min() >= 1 - tolerance
