"""Axes, working points and formulas shared across plans."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col

from eventloom.functions.axes import RegularAxis
from eventloom.functions.values import as_double, in_range
from eventloom.jobs.derive import Derivation
from eventloom.schema import JET_BB_SCORE, JET_PT

MAIN_SAMPLE_SET = "test_skim"
SMALL_CHUNK_SIZE = 256
MEDIUM_CHUNK_SIZE = 4096

MASS_RANGE = (40, 240)
MASS_AXIS = RegularAxis(20, *MASS_RANGE)
MET_AXIS = RegularAxis(20, 0, 200)

MIN_JET_PT = 450
MIN_JET_MASS = 40
MAX_MET = 140
MIN_MUON_PT = 55
MIN_TAG_SCORE = 0.75

JET_ANGLE = "ak4puppijet1_dphi08"
PHOTONS = "npholoose"
DERIVED = "derived"
ANGLE_PLUS_PHOTONS = Derivation(
    DERIVED, (JET_ANGLE, PHOTONS), lambda angle, photons: as_double(angle) + photons
)


def has_hard_jet() -> Column:
    """Check that the large-radius jet's pT is high enough for the triggers to be efficient."""
    return in_range(JET_PT, MIN_JET_PT, math.inf)


def has_one_hard_muon() -> Column:
    """Check that the event has exactly one muon and that it passes the trigger pT threshold."""
    return (col("nmuloose") == 1) & in_range("vmuoloose0_pt", MIN_MUON_PT, math.inf)


def is_tagged() -> Column:
    """Check that the large-radius jet passes the double-b tagger working point."""
    return in_range(JET_BB_SCORE, MIN_TAG_SCORE, math.inf)
