"""A binned profile-likelihood fit of the signal strength.

Spark aggregates the templates and aligns them by bin. Their size is fixed by the binning, so the
likelihood is maximized on the driver at a cost independent of the number of events.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, when

from eventloom.functions.kinematics import NOMINAL
from eventloom.operators.catalog import BACKGROUND, DATA, SIGNAL, is_kind
from eventloom.runtime import collect_bounded, create_local_dataframe

log = logging.getLogger(__name__)

MAX_FIT_BINS = 50_000
SIGNAL_STRENGTH = "signal_strength"
CONVERGED = "converged"
AT_ZERO = "at zero"
UNBOUNDED = "unbounded"
NOT_CONVERGED = "not converged"
# Fallback yield, with 100% uncertainty, for a region with no simulated background.
BACKGROUND_FLOOR = 1.0
MAX_STEPS = 500
MAX_DOUBLINGS = 20

_RESULT_SCHEMA = "parameter string, estimate double, low double, high double, status string, events double"
# A region's fitted background yield is treated as zero below this threshold.
_NEGLIGIBLE_YIELD = 1e-4


def fit_signal_strength(
    templates: DataFrame,
    region: Sequence[str],
    bins: Sequence[str],
    systematics: Sequence[str],
) -> DataFrame:
    """Fit ``strength * signal + background`` to the observed counts in all regions simultaneously.

    ``templates`` has ``kind``, ``variation`` (``nominal``, ``<systematic>_up``,
    ``<systematic>_down``), the ``region`` and ``bins`` columns, ``sumw`` and ``sumw2``. The
    background normalization floats in each region, each systematic is a nuisance parameter with a
    unit Gaussian constraint, and each bin may vary within its simulation's statistical uncertainty
    (Barlow and Beeston, 1993). No observed events are dropped: a bin with non-positive background
    or negative signal is merged with the following bins in its region until the result is usable.

    Returns each parameter's ``estimate``, its 68% interval and the number of observed ``events``
    that constrain it. Intervals come from the profile likelihood for the signal strength and from
    the Hessian for the other parameters. ``status`` is converged, not converged, unbounded (an
    interval bound is not finite) or at zero (a background fitted to zero, with an upper limit).
    The result is empty if there is no signal.
    """

    def sum_template(kind: str, variation: str, value_column: str = "sumw") -> Column:
        condition = is_kind(kind) & (col("variation") == variation)
        return F.sum(when(condition, col(value_column)).otherwise(0.0))

    variations = [
        NOMINAL,
        *(
            f"{name}_{direction}"
            for name in systematics
            for direction in ("up", "down")
        ),
    ]
    bin_yields = templates.groupBy(concat_ws("_", *region).alias("region"), *bins).agg(
        sum_template(DATA, NOMINAL).alias("observed"),
        sum_template(BACKGROUND, NOMINAL, "sumw2").alias("variance"),
        *(
            array(*(sum_template(k, v) for v in variations)).alias(k)
            for k in (SIGNAL, BACKGROUND)
        ),
    )
    rows = sorted(collect_bounded(bin_yields, MAX_FIT_BINS, "bins to fit"))
    bins_by_region = groupby(map(_Bin.of, rows), attrgetter("region"))
    fit_bins = [
        merged
        for _, region_bins in bins_by_region
        for merged in _merge_unusable_bins(region_bins)
    ]
    has_signal = any(fit_bin.signal[0] > 0 for fit_bin in fit_bins)
    estimates = _Likelihood(fit_bins, systematics).estimates() if has_signal else []
    if unreliable_params := [
        row[0] for row in estimates if row[4] in (UNBOUNDED, NOT_CONVERGED)
    ]:
        log.warning("the fit did not settle %s", ", ".join(unreliable_params))
    return create_local_dataframe(templates.sparkSession, estimates, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Bin:
    """A bin's observed count and its simulated yields for each variation, nominal first."""

    region: str
    observed: float
    variance: float
    signal: np.ndarray
    background: np.ndarray

    @classmethod
    def of(cls, row: Row) -> _Bin:
        return cls(
            row.region,
            row.observed,
            row.variance,
            *np.array([row.signal, row.background]),
        )

    @property
    def is_usable(self) -> bool:
        return self.background[0] > 0 and self.signal[0] >= 0

    def __add__(self, other: _Bin) -> _Bin:
        return _Bin(
            self.region,
            self.observed + other.observed,
            self.variance + other.variance,
            self.signal + other.signal,
            self.background + other.background,
        )


def _merge_unusable_bins(bins: Iterable[_Bin]) -> list[_Bin]:
    """Merge a region's unusable bins into the following bins, or the preceding ones at the end."""
    merged: list[_Bin] = []
    for fit_bin in bins:
        merged.append(
            merged.pop() + fit_bin if merged and not merged[-1].is_usable else fit_bin
        )
    while len(merged) > 1 and not merged[-1].is_usable:
        merged.append(merged.pop() + merged.pop())
    if merged[0].background[0] > 0:
        return merged
    floor = np.full_like(merged[0].background, BACKGROUND_FLOOR)
    return [replace(merged[0], background=floor, variance=BACKGROUND_FLOOR**2)]


class _Template:
    """Per-bin yields interpolated to match the up and down variations at nuisance values 1 and -1.

    Effects are multiplicative, so a variation has no effect in a bin where the nominal or varied
    yield is not positive.
    """

    def __init__(self, variations: Sequence[Sequence[float]]) -> None:
        yields = np.array(variations)
        self._nominal = yields[:, 0]
        varied, nominal = yields[:, 1:], yields[:, :1]
        both_positive = (varied > 0) & (nominal > 0)
        log_ratios = np.log(
            np.divide(varied, nominal, out=np.ones_like(varied), where=both_positive)
        )
        up = log_ratios[:, 0::2]
        down = log_ratios[:, 1::2]
        self._odd = (up - down) / 2
        self._even = (up + down) / (2 * math.tanh(1))

    def at(self, nuisances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the yields and their Jacobian with respect to the nuisance parameters."""
        smooth_sign = np.tanh(nuisances)
        yields = self._nominal * np.exp(
            self._odd @ nuisances + self._even @ (nuisances * smooth_sign)
        )
        log_derivatives = self._odd + self._even * (
            smooth_sign + nuisances * (1 - smooth_sign**2)
        )
        return yields, yields[:, None] * log_derivatives


class _Likelihood:
    """Likelihood over the signal strength, nuisances and each region's log background scale."""

    def __init__(self, bins: Sequence[_Bin], systematics: Sequence[str]) -> None:
        regions, region_indices = np.unique(
            [row.region for row in bins], return_inverse=True
        )
        self._in_region = np.eye(len(regions))[region_indices]
        self._observed = np.array([row.observed for row in bins])
        self._simulated = np.array(
            [row.background[0] ** 2 / row.variance for row in bins]
        )
        self._signal = _Template([row.signal for row in bins])
        self._background = _Template([row.background for row in bins])
        self._names = [
            SIGNAL_STRENGTH,
            *systematics,
            *(f"background_scale_{r}" for r in regions),
        ]
        self._nuisances = slice(1, 1 + len(systematics))
        self._scales = slice(1 + len(systematics), None)
        self._constrained = np.zeros(len(self._names))
        self._constrained[self._nuisances] = 1.0
        self._ran_out_of_steps = False

    def estimates(self) -> list[tuple]:
        """Return each parameter's name, estimate, interval bounds, status and observed count."""
        best_fit, min_nll = self._minimise(np.zeros(len(self._names)))
        errors = np.sqrt(np.abs(np.diag(np.linalg.pinv(self._evaluate(best_fit)[2]))))
        results = np.stack([best_fit, best_fit - errors, best_fit + errors], axis=1)
        results[0, 1:] = [
            self._interval_end(0, best_fit, min_nll, sign * errors[0])
            for sign in (-1, 1)
        ]

        status = np.full(len(best_fit), CONVERGED, object)
        background_yields = (
            self._background.at(best_fit[self._nuisances])[0] @ self._in_region
        )
        zero_yield_regions = np.flatnonzero(
            background_yields * np.exp(best_fit[self._scales]) < _NEGLIGIBLE_YIELD
        )
        for index in zero_yield_regions + self._scales.start:
            results[index] = (
                -math.inf,
                -math.inf,
                self._interval_end(index, best_fit, min_nll, 1.0),
            )
            status[index] = AT_ZERO
        with np.errstate(over="ignore"):
            results[self._scales] = np.exp(results[self._scales])
        status[~np.isfinite(results).all(axis=1)] = UNBOUNDED
        if self._ran_out_of_steps:
            status[:] = NOT_CONVERGED

        event_counts = np.full(len(best_fit), self._observed.sum())
        event_counts[self._scales] = self._observed @ self._in_region
        return list(zip(self._names, *results.T, status, event_counts))

    def _evaluate(
        self, params: np.ndarray
    ) -> tuple[float, np.ndarray | None, np.ndarray | None]:
        """Return the negative log-likelihood (NLL), its gradient and its expected Hessian."""
        signal, signal_jacobian = self._signal.at(params[self._nuisances])
        background, background_jacobian = self._background.at(params[self._nuisances])
        scale = self._in_region @ np.exp(params[self._scales])
        expected = params[0] * signal + scale * background
        if not (expected > 0).all():
            return math.inf, None, None

        n, n_eff = self._observed, self._simulated
        bin_scale = (n + n_eff) / (expected + n_eff)
        bin_nll = -n * np.log(expected) - (n + n_eff) * np.log(bin_scale)
        jacobian = np.column_stack(
            [
                signal,
                params[0] * signal_jacobian + scale[:, None] * background_jacobian,
                self._in_region * (scale * background)[:, None],
            ]
        )
        pulls = self._constrained * params
        gradient = (bin_scale - n / expected) @ jacobian + pulls
        hessian = jacobian.T / (expected + expected**2 / n_eff) @ jacobian + np.diag(
            self._constrained
        )
        return bin_nll.sum() + pulls @ pulls / 2, gradient, hessian

    def _minimise(
        self, initial_params: np.ndarray, fixed_index: int | None = None
    ) -> tuple[np.ndarray, float]:
        """Minimize the NLL by Fisher scoring with step halving, optionally fixing one parameter."""
        free_mask = np.arange(len(initial_params)) != fixed_index
        with np.errstate(all="ignore"):
            params, (nll, gradient, hessian) = initial_params, self._evaluate(
                initial_params
            )
            if not math.isfinite(nll):
                return params, math.inf
            for _ in range(MAX_STEPS):
                step = np.zeros(len(params))
                step[free_mask] = (
                    -np.linalg.pinv(hessian[np.ix_(free_mask, free_mask)])
                    @ gradient[free_mask]
                )
                for halvings in range(30):
                    candidate = params + step / 2**halvings
                    evaluation = self._evaluate(candidate)
                    if evaluation[0] < nll - 1e-10:
                        params, (nll, gradient, hessian) = candidate, evaluation
                        break
                else:
                    return params, nll
        self._ran_out_of_steps = True
        return params, nll

    def _interval_end(
        self, index: int, best_fit: np.ndarray, min_nll: float, initial_step: float
    ) -> float:
        """Find where the profile NLL rises by 0.5 in the direction of ``initial_step``.

        Returns a signed infinity if no crossing is found.
        """

        def is_outside(offset: float) -> bool:
            initial_params = best_fit + offset * (np.arange(len(best_fit)) == index)
            return self._minimise(initial_params, index)[1] > min_nll + 0.5

        inside, outside = 0.0, initial_step
        for _ in range(MAX_DOUBLINGS):
            if is_outside(outside):
                break
            inside, outside = outside, 2 * outside
        else:
            return math.copysign(math.inf, initial_step)
        for _ in range(20):
            midpoint = (inside + outside) / 2
            inside, outside = (
                (inside, midpoint) if is_outside(midpoint) else (midpoint, outside)
            )
        return best_fit[index] + outside
