"""Plan shape: no Python evaluation, no Cartesian product, filters and columns reach the scan."""

import contextlib
import io
import os

from drivefit.plans import queries
from drivefit.plans.tables import Fleet


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_key_frame_scan_prunes_columns_and_pushes_filter(spark, data_dir):
    fleet = Fleet(spark, os.path.join(data_dir, "sf0.001"))
    scans = [line for line in _plan(fleet.key_frames).split("\n") if "FileScan" in line and "sample_data" in line]
    assert len(scans) == 1
    assert "EqualTo(is_key_frame,true)" in scans[0]
    columns = scans[0].split("[", 1)[1].split("]", 1)[0]
    assert "ego_pose_token" not in columns and "filename" not in columns and "width" not in columns


def test_deduplication_reduces_before_the_shuffle(spark, data_dir):
    fleet = Fleet(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(fleet.samples)
    assert "WindowGroupLimit" in plan
