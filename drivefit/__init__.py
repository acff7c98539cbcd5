"""drivefit: scene readiness scoring for recorded driving data, built on Spark.

The library reads the token-linked metadata of a fleet's recorded drives
(scenes, keyframe samples, sensor captures, labelled objects), resolves the
current version of every row, runs data-quality checks, and combines five
quality dimensions into one Data Readiness Score (DRS) per scene.  Every
step is a Spark DataFrame plan, so the same code runs on a laptop sample or
on a whole fleet's logs.
"""

from drivefit.config import ReadinessConfig, DEFAULT_CONFIG

__all__ = ["ReadinessConfig", "DEFAULT_CONFIG"]
