"""Intermediate tables of the text and vector jobs; see `drivefit.sources.scratch`."""

from drivefit.sources.scratch import Scratch

__all__ = ["Scratch"]
