"""Scoring parameters, gathered in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReadinessConfig:
    """Thresholds and weights used by the checks and the readiness score.

    The defaults are the published scoring rules; every job accepts another
    instance so that a team can experiment without editing code.
    """

    # Camera-lidar sync threshold of check C2 and dimension D3, in milliseconds.
    sync_threshold_ms: float = 60.0
    # Threshold of the retired all-sensor sync design, in milliseconds.
    retired_sync_threshold_ms: float = 50.0
    # Modalities whose key frames take part in the sync check.
    sync_modalities: tuple[str, ...] = ("camera", "lidar")
    # Channels a complete rig records (6 cameras, 1 lidar, 5 radars).
    expected_channels: int = 12
    # Radar channels a complete rig records.
    radar_channels: int = 5
    # Nominal keyframe rate in Hz.
    capture_rate_hz: float = 2.0
    # Size of the object taxonomy used by the diversity dimension.
    total_categories: int = 23
    # Weights of D1..D5 in the composite score, applied left to right.
    weights: tuple[float, float, float, float, float] = (0.25, 0.25, 0.2, 0.2, 0.1)
    # Readiness bands: inclusive floors, best first; scores below the last floor get `lowest_band`.
    band_floors: tuple[tuple[str, float], ...] = (
        ("Excellent", 90.0),
        ("Good", 76.0),
        ("Marginal", 61.0),
        ("Needs Repair", 41.0),
    )
    lowest_band: str = "Reject"
    # Scores whose max - min stays below this many points count as clustered.
    tight_spread: float = 10.0
    # A gap between consecutive samples longer than this (microseconds) is a long gap:
    # one and a half nominal 2 Hz intervals.
    long_gap_us: int = 750_000

    @property
    def sync_threshold_us(self) -> int:
        return int(round(self.sync_threshold_ms * 1000))

    @property
    def band_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.band_floors) + (self.lowest_band,)


DEFAULT_CONFIG = ReadinessConfig()

# Display labels of the five dimensions, in D1..D5 order, with their score columns.
DIMENSIONS: tuple[tuple[str, str], ...] = (
    ("Sensor Coverage", "d1_sensor_coverage"),
    ("Frame Completeness", "d2_frame_completeness"),
    ("Timestamp Alignment", "d3_timestamp_alignment"),
    ("Annotation Validity", "d4_annotation_validity"),
    ("Scene Diversity", "d5_scene_diversity"),
)
