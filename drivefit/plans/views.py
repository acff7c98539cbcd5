"""Report views over the stored report table, which was scored once for all of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from drivefit.config import DEFAULT_CONFIG, ReadinessConfig
from drivefit.operators import reports
from drivefit.operators.scores import SCORE_COLUMNS
from drivefit.plans import jobs
from drivefit.sources.store import TableStore


# What each view shows, given the report, the configuration and the name of a scene.
VIEWS: dict[str, Callable[[DataFrame, ReadinessConfig, str | None], DataFrame]] = {
    "leaderboard": lambda report, config, scene: reports.leaderboard(report),
    "annotation_quality": lambda report, config, scene: reports.annotation_quality(report),
    "subscore_breakdown": lambda report, config, scene: reports.subscore_breakdown(
        report if scene is None else report.join(reports.scene_lookup(report, scene).select("scene_token"), "scene_token", "left_semi")),
    "scene_lookup": lambda report, config, scene: reports.scene_lookup(report, scene),
    "dataset_overview": lambda report, config, scene: reports.dataset_overview(report, config),
    "band_distribution": lambda report, config, scene: reports.band_distribution(report, config),
    "dimension_ranges": lambda report, config, scene: reports.dimension_ranges(report),
    "weakest_dimension": lambda report, config, scene: reports.weakest_dimension(report),
    "drs": lambda report, config, scene: report.select(*SCORE_COLUMNS),
}


def view(store: TableStore, name: str, scene: str | None = None, config: ReadinessConfig = DEFAULT_CONFIG) -> DataFrame:
    """One view of the report as it was last refreshed; `scene` picks a scene by name where the view shows single scenes."""
    if jobs.REPORT_TABLE not in store.versions():
        raise LookupError(f"{store.root} holds no report yet; load a dataset first")
    return VIEWS[name](jobs.stored_report(store), config, scene)
