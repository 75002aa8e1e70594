"""Depth maps to point clouds, and the largest distance within a cloud.

A depth map is a row-major ``height x width`` array.  Back-projection uses a
pinhole model on the (optionally thinned) pixel grid; the farthest pair of a
cloud is found exactly by pruning: a lower bound ``L`` comes from the
points extreme along the axes, the cloud's bounding box is cut into a coarse
grid, and only points of cell pairs whose farthest corners are at least
``L`` apart are compared.  Everything is a Spark join or aggregate keyed by
frame, so large clouds spread over tasks instead of looping in one.

Within a tolerance, :func:`farthest_points_approx` needs no pairs at all: it looks
along fixed directions and takes time linear in the pixels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Camera parameters of the depth example: focal length, image centre, pixel
# size and depth scale.
DEFAULT_F = 1.0
DEFAULT_CX = 512.0
DEFAULT_CY = 512.0
DEFAULT_PIXEL_SIZE = 1.12e-6
DEFAULT_DEPTH_SCALE = 0.001


def valid_depth_maps(maps: DataFrame) -> Column:
    return (F.col("depth").isNotNull()
            & (F.size("depth") == F.col("height").cast("long") * F.col("width")))


def depth_quarantine(maps: DataFrame) -> DataFrame:
    """Maps that cannot be read as rows of ``width`` values, unchanged, with the ``reason``."""
    reason = F.when(F.col("depth").isNull(), "missing").when(~valid_depth_maps(maps), "length")
    return maps.withColumn("reason", reason).where(F.col("reason").isNotNull())


def depth_downsample(maps: DataFrame, k: int = 2) -> DataFrame:
    """Keep every k-th row and column of each valid map (0-based), in row-major order."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = F.col("width")
    kept = F.filter("depth", lambda x, i: ((F.floor(i / w) % k) == 0) & ((i % w) % k == 0))
    # Thin first, in its own projection: in one select list the new width
    # would be visible to the lambda as a lateral alias.
    thinned = maps.where(valid_depth_maps(maps)).select(
        "frame_id", "height", "width", kept.alias("_kept"))
    return thinned.select(
        "frame_id",
        F.ceil(F.col("height") / k).cast("int").alias("height"),
        F.ceil(F.col("width") / k).cast("int").alias("width"),
        F.col("_kept").alias("depth"))


def depth_to_points(maps: DataFrame, f: float = DEFAULT_F, cx: float = DEFAULT_CX,
                    cy: float = DEFAULT_CY, pixel_size: float = DEFAULT_PIXEL_SIZE,
                    depth_scale: float = DEFAULT_DEPTH_SCALE, k: int = 1) -> DataFrame:
    """One row per non-NaN pixel of each valid map: (frame_id, point_id, x, y, z).

    ``point_id = j * w + i`` on the thinned grid of width ``w``; the focal
    length stays unscaled by ``k``, as in the original projection.
    """
    d = depth_downsample(maps, k) if k > 1 else maps.where(valid_depth_maps(maps)).select(
        "frame_id", "height", "width", "depth")
    p = d.select("frame_id", "width", F.posexplode("depth").alias("point_id", "_d"))
    dd = F.col("_d").cast("double")
    i = (F.col("point_id") % F.col("width")).cast("double")
    j = F.floor(F.col("point_id") / F.col("width")).cast("double")
    return (p.where(~F.isnan("_d"))
            .select("frame_id", F.col("point_id").cast("long").alias("point_id"),
                    ((i - F.lit(cx / k)) * dd * F.lit(pixel_size) / F.lit(f)).alias("x"),
                    ((j - F.lit(cy / k)) * dd * F.lit(pixel_size) / F.lit(f)).alias("y"),
                    (dd * F.lit(depth_scale)).alias("z")))


def _sq(a: str, b: str) -> Column:
    return ((F.col(f"{a}.x") - F.col(f"{b}.x")) ** 2 + (F.col(f"{a}.y") - F.col(f"{b}.y")) ** 2
            + (F.col(f"{a}.z") - F.col(f"{b}.z")) ** 2)


def point_cloud_diameter(points: DataFrame, grid: int = 6, tolerance: float = 0.0) -> DataFrame:
    """Per frame with at least two points: the largest pairwise distance and its pair.

    Exact when ``tolerance`` is 0; ties go to the smallest ``point_a``, then
    the smallest ``point_b``.  With ``tolerance`` = e > 0, cell pairs that
    cannot beat ``L / (1 - e)`` are skipped, which keeps the result within a
    factor ``1 - e`` of the exact diameter (and never above it) while
    comparing far fewer points on large clouds.
    """
    pts = points.select("frame_id", "point_id", "x", "y", "z")
    box = pts.groupBy("frame_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min(c).alias(f"lo_{c}") for c in "xyz"], *[F.max(c).alias(f"hi_{c}") for c in "xyz"],
        *[F.min_by(F.struct("x", "y", "z", "point_id"), F.col(c)).alias(f"pmin_{c}") for c in "xyz"],
        *[F.max_by(F.struct("x", "y", "z", "point_id"), F.col(c)).alias(f"pmax_{c}") for c in "xyz"])
    ext = [f"pmin_{c}" for c in "xyz"] + [f"pmax_{c}" for c in "xyz"]

    def dist(a, b):
        return F.sqrt((F.col(a)["x"] - F.col(b)["x"]) ** 2 + (F.col(a)["y"] - F.col(b)["y"]) ** 2
                      + (F.col(a)["z"] - F.col(b)["z"]) ** 2)
    ext_pairs = [(a, b) for ai, a in enumerate(ext) for b in ext[ai + 1:]]
    lower = F.greatest(*[dist(a, b) for a, b in ext_pairs])
    box = box.where(F.col("n") >= 2).withColumn("_L", lower)
    # The extreme pairs themselves are always candidates, so a frame keeps a
    # pair even when every cell pair is pruned.
    ext_cand = box.select("frame_id", F.explode(F.array(*[
        F.struct((dist(a, b) ** 2).alias("_d2"),
                 F.least(F.col(a)["point_id"], F.col(b)["point_id"]).alias("point_a"),
                 F.greatest(F.col(a)["point_id"], F.col(b)["point_id"]).alias("point_b"))
        for a, b in ext_pairs])).alias("e")).select("frame_id", "e.*").where(
        F.col("point_a") < F.col("point_b"))

    def cell(c):
        span = F.col(f"hi_{c}") - F.col(f"lo_{c}")
        idx = F.when(span > 0, F.floor((F.col(c) - F.col(f"lo_{c}")) / span * grid)).otherwise(F.lit(0))
        return F.least(idx, F.lit(grid - 1)).cast("int")
    cells = F.col("cx") * (grid * grid) + F.col("cy") * grid + F.col("cz")
    p = (pts.join(box.select("frame_id", *[f"lo_{c}" for c in "xyz"], *[f"hi_{c}" for c in "xyz"]),
                  "frame_id")
         .select("frame_id", "point_id", "x", "y", "z", cell("x").alias("cx"), cell("y").alias("cy"),
                 cell("z").alias("cz"))
         .select("frame_id", "point_id", "x", "y", "z", cells.alias("cell")))
    cstat = p.groupBy("frame_id", "cell").agg(
        *[F.min(c).alias(f"a{c}") for c in "xyz"], *[F.max(c).alias(f"b{c}") for c in "xyz"])
    ca, cb = cstat.alias("ca"), cstat.alias("cb")
    far = F.sqrt(sum((F.greatest(F.col(f"cb.b{c}") - F.col(f"ca.a{c}"),
                                 F.col(f"ca.b{c}") - F.col(f"cb.a{c}"))) ** 2 for c in "xyz"))
    # A little slack absorbs rounding between the corner bound and point distances.
    need = (F.col("_L") / F.lit(1.0 - tolerance) if tolerance > 0 else F.col("_L")) * F.lit(1 - 1e-12)
    bound = box.select(F.col("frame_id").alias("_f"), "_L")
    pairs = (ca.join(cb, (F.col("ca.frame_id") == F.col("cb.frame_id"))
                     & (F.col("ca.cell") <= F.col("cb.cell")))
             .join(bound, F.col("ca.frame_id") == F.col("_f"))
             .where(far >= need)
             .select(F.col("ca.frame_id").alias("_pf"), F.col("ca.cell").alias("cell_a"),
                     F.col("cb.cell").alias("cell_b")))
    pa = p.alias("pa")
    pb = p.alias("pb")
    cand = (pairs.join(pa, (F.col("pa.frame_id") == F.col("_pf")) & (F.col("pa.cell") == F.col("cell_a")))
            .join(pb, (F.col("pb.frame_id") == F.col("_pf")) & (F.col("pb.cell") == F.col("cell_b"))
                  & ((F.col("cell_a") != F.col("cell_b")) | (F.col("pa.point_id") < F.col("pb.point_id")))))
    a_id = F.least("pa.point_id", "pb.point_id")
    b_id = F.greatest("pa.point_id", "pb.point_id")
    cand = cand.select(F.col("_pf").alias("frame_id"), _sq("pa", "pb").alias("_d2"),
                       a_id.alias("point_a"), b_id.alias("point_b"))
    if tolerance > 0:
        cand = cand.unionByName(ext_cand)
    best = F.max_by(F.struct("_d2", "point_a", "point_b"),
                    F.struct(F.col("_d2"), -F.col("point_a"), -F.col("point_b")))
    return (cand.groupBy("frame_id").agg(best.alias("_b"))
            .select("frame_id", F.sqrt("_b._d2").alias("max_distance"), "_b.point_a", "_b.point_b"))


# Points are looked at in blocks of so many, which bounds the memory for large maps.
POINT_BLOCK = 1 << 14


def directions(tolerance: float) -> np.ndarray:
    """Unit vectors on a half sphere, at a cosine of at least ``1 - tolerance`` from any line.

    A spiral of n points leaves at most 2.3 / n of the cosine.
    """
    n = int(np.ceil(2.3 / tolerance))
    height = (np.arange(n) + 0.5) / n
    turn = np.arange(n) * np.pi * (3 - 5 ** 0.5)
    radius = np.sqrt(1 - height ** 2)
    return np.stack([radius * np.cos(turn), radius * np.sin(turn), height])


def farthest_points_approx(maps: DataFrame, tolerance: float = 0.01, f: float = DEFAULT_F, cx: float = DEFAULT_CX,
                           cy: float = DEFAULT_CY, pixel_size: float = DEFAULT_PIXEL_SIZE,
                           depth_scale: float = DEFAULT_DEPTH_SCALE) -> DataFrame:
    """Per map with at least two points: two of them, no nearer than ``1 - tolerance`` times the largest distance.

    For each of some fixed directions the first and the last point along it are
    found; one direction lies so close to the farthest pair that its two points are
    far enough apart.  Maps are read where they lie, without a shuffle.
    """
    valid = maps.where(valid_depth_maps(maps)).select("frame_id", "width", "depth")

    def run(batches):
        along = directions(tolerance)
        every = np.arange(along.shape[1])
        for batch in batches:
            found = []
            for frame_id, width, depth in batch.itertuples(index=False):
                depth = np.asarray(depth, np.float32).astype(float)
                ids = np.flatnonzero(~np.isnan(depth))
                if len(ids) < 2:
                    continue
                d = depth[ids]
                points = np.stack([(ids % width - cx) * d * pixel_size / f, (ids // width - cy) * d * pixel_size / f,
                                   d * depth_scale], axis=1)
                ends = []
                for sign in (1, -1):
                    best, place = np.full(len(every), -np.inf), np.zeros(len(every), int)
                    for at in range(0, len(points), POINT_BLOCK):
                        reach = points[at:at + POINT_BLOCK] @ (sign * along)
                        top = reach.argmax(axis=0)
                        better = reach[top, every] > best
                        best[better], place[better] = reach[top, every][better], at + top[better]
                    ends.append(place)
                # Where all points are equal, any two will do.
                a, b = np.append(ends[0], 0), np.append(ends[1], 1)
                distance = np.where(a == b, -1.0, np.sqrt(((points[a] - points[b]) ** 2).sum(axis=1)))
                k = distance.argmax()
                found.append((frame_id, distance[k], ids[min(a[k], b[k])], ids[max(a[k], b[k])]))
            yield pd.DataFrame(found, columns=["frame_id", "max_distance", "point_a", "point_b"])
    return valid.mapInPandas(run, "frame_id long, max_distance double, point_a long, point_b long")
