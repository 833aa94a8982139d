"""Per-event kinematics computed from jets, missing momentum (MET) and the generator-level boson."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    cos,
    greatest,
    hypot,
    least,
    lit,
    sin,
    when,
)

from eventloom.functions.values import (
    ColumnOrName,
    all_finite,
    as_double,
    finite_or_null,
    null_as_false,
)
from eventloom.schema import JET_MASS, JET_PHI, JET_PT, MET, NARROW_JET_INDICES

NOMINAL = "nominal"


def delta_phi(phi1: ColumnOrName, phi2: ColumnOrName) -> Column:
    """Return the absolute azimuthal separation, in the range [0, pi]."""
    diff = F.abs(as_double(phi1) - as_double(phi2)) % math.tau
    return least(diff, math.tau - diff)


def shifted_jet_pt(shift: str) -> Column:
    """Return the wide jet's pT under an energy shift, or null if it is not finite."""
    return finite_or_null(JET_PT if shift == NOMINAL else f"{JET_PT}_{shift}")


def shifted_met(shift: str) -> Column:
    """Return the MET magnitude under an energy shift, or null if any input is not finite."""
    if shift == NOMINAL:
        return finite_or_null(MET)
    met, phi = as_double(MET), as_double("pfmetphi")
    x = met * cos(phi) + as_double(f"metxcorr{shift}")
    y = met * sin(phi) + as_double(f"metycorr{shift}")
    input_cols = (MET, "pfmetphi", f"metxcorr{shift}", f"metycorr{shift}")
    return when(all_finite(*input_cols), hypot(x, y))


class OppositeJetSummary(NamedTuple):
    """Per-event aggregates of the narrow jets in the hemisphere opposite the wide jet."""

    n_opposite: Column
    opposite_ht: Column
    best_score: Column
    best_jet: Column


def btag_score(jet_index: int) -> Column:
    """Return the b-tag score: the probability that a narrow jet contains one or two b hadrons."""
    return as_double(f"ak4puppijet{jet_index}_deepcsvb") + as_double(
        f"ak4puppijet{jet_index}_deepcsvbb"
    )


def summarise_opposite_jets(min_pt: float = 30.0) -> OppositeJetSummary:
    """Summarise the narrow jets opposite the wide jet, where a b jet indicates a top-quark pair.

    The best jet is the one with the highest b-tag score. Ties go to the leading jet.
    """
    count, ht, scores = lit(0), lit(0.0), []
    for i in NARROW_JET_INDICES:
        pt = as_double(f"ak4puppijet{i}_pt")
        dphi = as_double(f"ak4puppijet{i}_dphi08")
        score = btag_score(i)
        is_opposite = (
            all_finite(pt, dphi, score) & (pt > min_pt) & (F.abs(dphi) > math.pi / 2)
        )
        count += when(is_opposite, 1).otherwise(0)
        ht += when(is_opposite, pt).otherwise(0.0)
        scores.append(when(is_opposite, score))
    best_score = greatest(*scores)
    return OppositeJetSummary(
        count,
        ht,
        best_score,
        (array_position(array(*scores), best_score) - 1).cast("int"),
    )


def classify_boson_match(
    max_delta_phi: float = 0.8, pt_tolerance: float = 0.5, mass_tolerance: float = 0.25
) -> Column:
    """Classify how well the wide jet matches the generator-level boson.

    Returns ``no_boson``, ``no_jet``, ``far`` (separated by at least ``max_delta_phi``), ``matched``
    (pT and mass within the relative tolerances) or ``partial``.
    """

    def is_close(reco_col: str, gen_col: str, tolerance: float) -> Column:
        return F.abs(as_double(reco_col) - as_double(gen_col)) < tolerance * as_double(
            gen_col
        )

    is_matched = is_close(JET_PT, "genvpt", pt_tolerance) & is_close(
        JET_MASS, "genvmass", mass_tolerance
    )
    return (
        when(~null_as_false(all_finite("genvpt", "genvphi", "genvmass")), "no_boson")
        .when(~null_as_false(all_finite(JET_PT, JET_PHI, JET_MASS)), "no_jet")
        .when(delta_phi(JET_PHI, "genvphi") >= max_delta_phi, "far")
        .when(is_matched, "matched")
        .otherwise("partial")
    )
