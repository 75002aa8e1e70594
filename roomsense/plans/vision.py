"""Frame, detection and depth-map jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators import geometry as geo
from roomsense.operators import vision as vi
from roomsense.sources.store import run_folder, stored_table
from roomsense.sources.tables import Tables


def frame_scan(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Frames with complete RGB pixel data; the others go to ``<out>/quarantine``."""
    frames = Tables(spark, tables).frames
    vi.frame_quarantine(frames).write.parquet(f"{out or run_folder(spark, 'frame-scan')}/quarantine")
    return vi.frame_scan(frames)


def frame_quarantine(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Frames that are not complete RGB images, with the reason."""
    return stored_table(vi.frame_quarantine(Tables(spark, tables).frames), out or run_folder(spark, "frame-quarantine"))


def depth_quarantine(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Depth maps that are missing or of the wrong length, with the reason."""
    return stored_table(geo.depth_quarantine(Tables(spark, tables).depth_maps), out or run_folder(spark, "depth-quarantine"))


def frame_resize_385(spark: SparkSession, tables: str) -> DataFrame:
    """Frames with a short side of 385 and colours from 0 to 1."""
    return vi.frame_resize(Tables(spark, tables).frames, 385)


def frame_name(spark: SparkSession, tables: str) -> DataFrame:
    """File names checked against capture times; names a camera used twice."""
    return vi.frame_name(Tables(spark, tables).frames)


def frame_retention(spark: SparkSession, tables: str, as_of=None, out: str | None = None) -> DataFrame:
    """Frames flagged expired by the five-minute retention rule.

    The frames themselves are written below ``out`` in two sets, by ``expired``.
    """
    out = out or run_folder(spark, "frame-retention")
    frames = Tables(spark, tables).frames
    flags = vi.frame_retention(frames, as_of)
    frames.join(flags.select("frame_id", "expired"), "frame_id").write.partitionBy("expired").parquet(out)
    return flags


def people_count(spark: SparkSession, tables: str) -> DataFrame:
    """People detected in every frame, zero when none."""
    t = Tables(spark, tables)
    return vi.people_count(t.frames, t.detections, t.classes)


def class_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Detections per frame and class, zeros included."""
    t = Tables(spark, tables)
    return vi.class_histogram(t.frames, t.detections, t.classes)


def room_people_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each room's camera frames with their people counts."""
    t = Tables(spark, tables)
    return vi.room_people_counts(t.frames, t.detections, t.classes, t.rooms)


def frame_preprocess(spark: SparkSession, tables: str) -> DataFrame:
    """Depth-model input tensors of every valid frame, summarised per channel.

    The tensors themselves (3 x 1024 x 1024 float32 per frame) are what
    :func:`write_frame_tensors` stores; the summary keeps the result small.
    """
    return vi.frame_preprocess(Tables(spark, tables).frames, then=vi.tensor_summary, schema=vi.TENSOR_SUMMARY)


def write_frame_tensors(spark: SparkSession, tables: str, out_path: str) -> DataFrame:
    vi.frame_preprocess(Tables(spark, tables).frames).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def detect_objects(spark: SparkSession, tables: str, detector_factory=vi.brightness_detector) -> DataFrame:
    """Boxes of a detector run over every valid frame (a stand-in detector by default)."""
    return vi.detect_objects(Tables(spark, tables).frames, detector_factory)


def estimate_depth(spark: SparkSession, tables: str, depth_factory=vi.luminance_depth) -> DataFrame:
    """Depth maps of a depth model run over every valid frame (a stand-in model by default)."""
    return vi.estimate_depth(Tables(spark, tables).frames, depth_factory)


def depth_downsample(spark: SparkSession, tables: str, k: int = 2) -> DataFrame:
    """Every depth map thinned to every k-th row and column."""
    return geo.depth_downsample(Tables(spark, tables).depth_maps, k)


def depth_to_points(spark: SparkSession, tables: str) -> DataFrame:
    """Every depth pixel back-projected to a 3-D point."""
    return geo.depth_to_points(Tables(spark, tables).depth_maps)


def point_cloud_diameter(spark: SparkSession, tables: str) -> DataFrame:
    """Exact farthest pair of points per frame."""
    return geo.point_cloud_diameter(geo.depth_to_points(Tables(spark, tables).depth_maps))


def point_cloud_diameter_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Farthest pair per frame within one percent."""
    return geo.farthest_points_approx(Tables(spark, tables).depth_maps)


def room_extent(spark: SparkSession, tables: str) -> DataFrame:
    """Each room's largest point-cloud diameter over its cameras' depth maps."""
    t = Tables(spark, tables)
    diam = geo.point_cloud_diameter(geo.depth_to_points(t.depth_maps))
    rf = vi.room_frames(t.frames.select("frame_id", "device_id", "captured_at"), t.rooms)
    j = rf.join(diam, "frame_id")
    best = F.max_by(F.struct("max_distance", "frame_id"),
                    F.struct(F.col("max_distance"), -F.col("frame_id")))
    return (j.groupBy("room_id").agg(F.count(F.lit(1)).alias("n_frames"), best.alias("_b"))
            .select("room_id", "n_frames", F.col("_b.max_distance").alias("extent"),
                    F.col("_b.frame_id").alias("frame_id")))


def write_room_extent(spark: SparkSession, tables: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Write room extents and quarantine unusable depth maps with a reason."""
    geo.depth_quarantine(Tables(spark, tables).depth_maps).write.mode("overwrite").parquet(quarantine_path)
    room_extent(spark, tables).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
