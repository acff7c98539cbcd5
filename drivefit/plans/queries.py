"""One function per query: `(spark, root) -> DataFrame` over a folder of raw tables.

`root` holds the eight raw tables as `<root>/<table>.parquet` (a file or a
folder of part files).  Every function builds a lazy plan; nothing is
collected to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig
from drivefit.operators import audits, chains, checks, flatten, levels, reports, scores, tracks
from drivefit.operators import fleet as fleet_ops
from drivefit.plans import deliveries, jobs, quarantine
from drivefit.plans.tables import Fleet, with_deliveries
from drivefit.schemas import RAW_TABLES
from drivefit.session import work_folder
from drivefit.sources.raw import drop_position


LOG = logging.getLogger("drivefit")


def _fleet(spark: SparkSession, root: str, config: ReadinessConfig = DEFAULT_CONFIG) -> Fleet:
    return Fleet(spark, root, config=config)


# ---- checks -------------------------------------------------------------------------------

def frame_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: declared sample count against the count expected from its duration at 2 Hz."""
    f = _fleet(spark, root)
    return checks.frame_completeness(f.scenes, f.samples, f.config)


def timestamp_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: spread of its camera and lidar key-frame timestamps, within 60 ms or not."""
    f = _fleet(spark, root)
    return checks.timestamp_alignment(f.key_frames, f.config)


def timestamp_alignment_all_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Retired check: per sample, spread over the key frames of every sensor, against 50 ms."""
    f = _fleet(spark, root)
    return checks.timestamp_alignment(f.key_frames, f.config, modalities=(), threshold_ms=f.config.retired_sync_threshold_ms)


def annotation_validity(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: total, valid and ghost annotations and the ghost ratio."""
    f = _fleet(spark, root)
    return checks.annotation_validity(f.flagged_annotations, f.sample_scene)


def sync_by_scene(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample camera-lidar sync results with the scene of each sample."""
    f = _fleet(spark, root)
    return checks.sync_by_scene(checks.timestamp_alignment(f.key_frames, f.config), f.sample_scene)


def channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Key frames per channel beside the number of samples, to confirm coverage."""
    f = _fleet(spark, root)
    return checks.channel_counts(f.key_frames, f.samples)


def sync_delta_profile(spark: SparkSession, root: str) -> DataFrame:
    """Min, mean and max per-sample sync spread, camera-lidar and all sensors."""
    f = _fleet(spark, root)
    return checks.sync_delta_profile(f.key_frames, f.config)


# ---- dimensions and composite ------------------------------------------------------------

def d1_sensor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: distinct key-frame channels as a percentage of the twelve expected."""
    f = _fleet(spark, root)
    return scores.d1_sensor_coverage(f.key_frames, f.sample_scene, f.config)


def d2_frame_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: declared samples against those expected at 2 Hz, capped at 100."""
    f = _fleet(spark, root)
    return scores.d2_frame_completeness(f.scenes, f.samples, f.config)


def d3_timestamp_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: mean camera-lidar spread mapped to 0-100 against 60 ms, clamped after averaging."""
    f = _fleet(spark, root)
    spreads = _spreads_with_scene(f, f.config.sync_modalities)
    return scores.d3_from_spreads(spreads, f.config.sync_threshold_ms, "d3_timestamp_alignment")


def d4_annotation_validity(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: valid share times one minus ghost share, as a percentage."""
    f = _fleet(spark, root)
    return scores.d4_annotation_validity(f.flagged_annotations, f.sample_scene)


def d5_scene_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: distinct object categories as a percentage of 23, capped at 100."""
    f = _fleet(spark, root)
    return scores.d5_scene_diversity(f.annotations, f.sample_scene, f.config)


def settings_comparison(spark: SparkSession, root: str, settings=(("default", 60, 12, 2),)) -> DataFrame:
    """Scores and bands under several quality settings: name, sync threshold in ms, expected channels, capture rate in Hz."""
    f = _fleet(spark, root)
    named = {name: replace(f.config, sync_threshold_ms=threshold, expected_channels=channels, capture_rate_hz=rate)
             for name, threshold, channels, rate in settings}
    return scores.settings_comparison(scores.scene_measures(f.key_frames, f.samples, f.scenes, f.annotations, f.config), named)


def _spreads_with_scene(f: Fleet, modalities) -> DataFrame:
    return checks.sample_spreads(f.key_frames, modalities).join(f.sample_scene, "sample_token", "inner")


def d3_per_sample_clamp(spark: SparkSession, root: str) -> DataFrame:
    """Documented D3 variant: clamp each sample's alignment first, then average per scene."""
    f = _fleet(spark, root)
    return scores.d3_per_sample_clamp(_spreads_with_scene(f, f.config.sync_modalities), f.config)


def d3_retired_all_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Retired D3 design: alignment over the spread of all sensors' key frames against 50 ms."""
    f = _fleet(spark, root)
    return scores.d3_from_spreads(_spreads_with_scene(f, None), f.config.retired_sync_threshold_ms, "d3_all_sensors")


# ---- reports -------------------------------------------------------------------------------


# ---- audits and fleet analyses -----------------------------------------------------------


def raw_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows read from each of the eight raw tables, with their declared schemas enforced."""
    f = Fleet(spark, root, strict=True)
    return audits.raw_table_scan({t: f.raw(t) for t in RAW_TABLES})


def repeated_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct tokens, exact repeats and tokens exported with different contents."""
    f = _fleet(spark, root)
    return audits.repeated_tokens({t: f.raw(t) for t in RAW_TABLES})


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """For every token reference between raw tables, current rows naming no current row."""
    f = _fleet(spark, root)
    return audits.dangling_references({t: f.current(t) for t in RAW_TABLES}, {t: f.raw(t) for t in RAW_TABLES})


def declared_vs_actual_samples(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: declared sample count against the sample rows present."""
    f = _fleet(spark, root)
    return audits.declared_vs_actual_samples(f.scenes, f.samples)


def sample_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: longest gap between consecutive samples and gaps longer than 1.5 nominal intervals."""
    f = _fleet(spark, root)
    return audits.sample_gaps(f.samples, f.config.long_gap_us)


def unscored_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Scenes that get no score because none of their samples has a key frame."""
    f = _fleet(spark, root)
    return audits.unscored_scenes(f.scenes, f.samples, f.key_frames, f.current_sensor_records)


def channel_offset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: min, mean and max offset of key frames from their sample's instant."""
    f = _fleet(spark, root)
    return fleet_ops.channel_offset_profile(f.key_frames, f.samples)


def sync_pass_rate_by_scene(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: share of samples whose camera-lidar spread is within 60 ms."""
    f = _fleet(spark, root)
    return fleet_ops.sync_pass_rate_by_scene(f.key_frames, f.sample_scene, f.config)


def channel_counts_by_scene(spark: SparkSession, root: str) -> DataFrame:
    """Per scene and channel: key frames, samples with the channel, and coverage."""
    f = _fleet(spark, root)
    return fleet_ops.channel_counts_by_scene(f.key_frames, f.samples)


def missing_channels_by_scene(spark: SparkSession, root: str) -> DataFrame:
    """Per scene with key frames: the fleet's usual channels it lacks."""
    f = _fleet(spark, root)
    return fleet_ops.missing_channels_by_scene(f.key_frames, f.sample_scene)


def ghost_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per object category: share of ghost boxes."""
    return fleet_ops.ghost_rate_by_category(_fleet(spark, root).annotations)


def category_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per object category: annotations, share of all annotations, and scenes it appears in."""
    f = _fleet(spark, root)
    return fleet_ops.category_frequency(f.annotations, f.sample_scene)


def rarity_weighted_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: diversity weighting rare categories above common ones."""
    f = _fleet(spark, root)
    return fleet_ops.rarity_weighted_diversity(f.annotations, f.sample_scene, f.current("category"), f.config)


def radar_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: radar channels, coverage of the five radars, and mean radar spread."""
    f = _fleet(spark, root)
    return fleet_ops.radar_quality(f.key_frames, f.sample_scene, f.config)


def sync_delta_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the per-sample camera-lidar spread."""
    f = _fleet(spark, root)
    return fleet_ops.sync_delta_quantiles(f.key_frames, f.config)


def median_offset_sync(spark: SparkSession, root: str) -> DataFrame:
    """Per camera key frame: offset from the sample's lidar, corrected by the channel's median offset."""
    return fleet_ops.median_offset_sync(_fleet(spark, root).key_frames)


def log_sync_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per drive log and camera channel: how the camera-lidar offset drifts over the log, to find rigs that lose sync."""
    f = _fleet(spark, root)
    return fleet_ops.log_sync_drift(f.key_frames, f.samples, f.scenes)


def sweep_sync(spark: SparkSession, root: str) -> DataFrame:
    """Per camera record between key frames: the nearest lidar record in time and their offset, to tell which sweeps can be fused."""
    f = _fleet(spark, root)
    records = f.current("sample_data").select("token", "sample_token", "calibrated_sensor_token", "timestamp", "is_key_frame")
    return fleet_ops.sweep_sync(flatten.attach_channels(records, f.raw("calibrated_sensor"), f.raw("sensor")), f.sample_scene, f.config)


def quality_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Per scene, drive log and fleet: channels and object categories covered, and quantiles of the camera-lidar spread."""
    f = _fleet(spark, root)
    return levels.quality_by_level(f.key_frames, f.annotations, f.samples, f.scenes, f.raw("sensor"), f.raw("category"), f.config)


def object_track_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked object and scene: how long its boxes go without any lidar or radar point."""
    f = _fleet(spark, root)
    return tracks.object_track_evidence(f.annotations, f.samples)


# ---- flattening --------------------------------------------------------------------------

def flatten_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Raw scene rows projected to the stored scene columns."""
    return drop_position(flatten.flatten_scenes(_fleet(spark, root).raw("scene")))


def flatten_samples(spark: SparkSession, root: str) -> DataFrame:
    """Raw sample rows projected to the stored sample columns."""
    return drop_position(flatten.flatten_samples(_fleet(spark, root).raw("scene_sample")))


def keyframe_filter(spark: SparkSession, root: str) -> DataFrame:
    """Sensor records that are key frames."""
    return drop_position(flatten.keyframe_filter(_fleet(spark, root).raw("sample_data")))


def annotation_valid_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each annotation with its validity flag (a lidar or radar point confirms it)."""
    ann = _fleet(spark, root).raw("sample_annotation")
    return flatten.with_valid_flag(ann).select("token", "num_lidar_pts", "num_radar_pts", "valid_flag")


def flatten_sensor_data(spark: SparkSession, root: str) -> DataFrame:
    """Stored sensor records: key frames with channel and modality; unknown calibrations fail."""
    f = _fleet(spark, root)
    return drop_position(flatten.flatten_sensor_data(
        f.raw("sample_data"), f.raw("calibrated_sensor"), f.raw("sensor")
    ))


def flatten_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Stored annotations: category name and validity flag; unknown instances fail."""
    f = _fleet(spark, root)
    return drop_position(flatten.flatten_annotations(
        f.raw("sample_annotation"), f.raw("object_instance"), f.raw("category")
    ))


# ---- storing and whole jobs --------------------------------------------------------------


def reexport_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each later delivery changed in the stored tables: new and altered rows, with the columns that differ."""
    return deliveries.reexport_changes(spark, root)


def _new_folder(spark: SparkSession, prefix: str) -> str:
    return f"{work_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def sample_chain_walk(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: follow the sample chain from the first sample and check it reaches the declared last one."""
    work_folder(spark)
    f = _fleet(spark, root)
    return chains.sample_chain_walk(f.scenes, f.samples)


def sample_chain_loops(spark: SparkSession, root: str) -> DataFrame:
    """Per scene, after all later deliveries: whether its sample chain is complete, truncated or runs in a loop."""
    work_folder(spark)
    f = Fleet.from_frames(spark, {table: with_deliveries(spark, root, table) for table in ("scene", "scene_sample")})
    return chains.sample_chain_loops(f.scenes, f.samples)
