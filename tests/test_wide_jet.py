"""Test the wide-jet analysis against a reference event loop and its fit with injected signals."""

import itertools
import math
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from eventloom.operators.catalog import filter_by_kind
from eventloom.plans import wide_jet
from eventloom.plans.common_sql import LATEST_RECORDS
from eventloom.schema import ANALYSIS_COLUMNS
from eventloom.sources.tables import read_tables
from eventloom.sources.vector_stores import LongStore
from eventloom.stats.likelihood import fit_signal_strength
from tests.comparison import assert_rows, connect_duckdb

JET_PREFIX = "ak8puppijet0_"
TEMPLATES_SCHEMA = (
    "kind string, variation string, region string, bin int, sumw double, sumw2 double"
)
SIGNAL = np.array([0.0, 50, 10])
BACKGROUND = np.array([400.0, 300, 200])


def load_stored_events(tables):
    """Yield (dataset, event dict) from valid chunks; missing, non-finite or -999 values are NaN."""
    with connect_duckdb(tables) as connection:
        latest_records = connection.sql(
            f"WITH {LATEST_RECORDS} FROM winners"
        ).fetchall()
    chunks = defaultdict(dict)
    for _, dataset, chunk, name, data, *_ in latest_records:
        if name in ANALYSIS_COLUMNS:
            chunks[dataset, chunk][name] = data["ints"] or data["floats"] or []
    for (dataset, _), vectors in chunks.items():
        lengths_match = len(set(map(len, vectors.values()))) == 1
        if lengths_match and {JET_PREFIX + "pt", JET_PREFIX + "msd"} <= vectors.keys():
            for values in zip(*vectors.values()):
                valid = {
                    n: x
                    for n, x in zip(vectors, values)
                    if math.isfinite(x) and x != -999
                }
                yield dataset, defaultdict(lambda: math.nan, valid)


def classify_region(e):
    central = abs(e[JET_PREFIX + "eta"]) < 2.5
    good_jet = (
        central
        and 40 <= e[JET_PREFIX + "msd"] < 240
        and 0 <= e[JET_PREFIX + "n2sdb1"] < 0.3
    )
    flags = e["passjson"], e[JET_PREFIX + "istightvjet"], e["neleloose"], e["ntau"]
    if not good_jet or flags != (1, 1, 0, 0):
        return None
    prefixes = [f"ak4puppijet{k}_" for k in range(4)]
    b_jets = [j for j in prefixes if e[j + "deepcsvb"] + e[j + "deepcsvbb"] >= 0.5]
    if e["nmuloose"] == 0:
        vetoed = any(
            e[j + "pt"] > 30 and abs(e[j + "dphi08"]) > math.pi / 2 for j in b_jets
        )
        return None if vetoed else "signal"
    good_muon = (
        e["nmuloose"] == 1
        and e["vmuoloose0_pt"] >= 55
        and abs(e["vmuoloose0_eta"]) < 2.1
    )
    muon_recoils = math.cos(e["vmuoloose0_phi"] - e[JET_PREFIX + "phi"]) <= -0.5
    has_separated_b_jet = any(
        e[j + "pt"] >= 50 and e[j + "dr08"] >= 0.8 for j in b_jets
    )
    return "muon" if good_muon and muon_recoils and has_separated_b_jet else None


def lookup_correction_factor(cells, name, point, shift):
    def contains_point(cell):
        bounds = [(cell[f"{axis}_low"], cell[f"{axis}_high"]) for axis in "xy"]
        return all(
            not math.isnan(x)
            and (low is None or low <= x)
            and (high is None or x < high)
            for x, (low, high) in zip(point, bounds)
        )

    matches = [
        cell for cell in cells if cell["correction"] == name and contains_point(cell)
    ]
    latest = max(
        matches, key=lambda cell: cell["correction_id"], default={"factor": 1.0}
    )
    return (
        latest["factor"]
        if latest.get(f"factor_{shift}") is None
        else latest[f"factor_{shift}"]
    )


def compute_variations(e, cells):
    """Yield (name, jet pT, MET, weight) for each variation of a simulated event."""
    sources = [*wide_jet.CORRECTIONS, "jes", "jer"]
    for source, shift in [
        ("nominal", None),
        *itertools.product(sources, ("up", "down")),
    ]:
        pt = e[JET_PREFIX + "pt"]
        met = e["pfmet"]
        weight = np.nan_to_num(e["scale1fb"], nan=1.0)
        for name, inputs in wide_jet.CORRECTIONS.items():
            point = [e[column] for column in inputs]
            weight *= lookup_correction_factor(
                cells, name, point, shift if name == source else None
            )
        if source in ("jes", "jer"):
            pt = e[f"{JET_PREFIX}pt_{source}{shift}"]
            met = math.hypot(
                met * math.cos(e["pfmetphi"]) + e[f"metxcorr{source}{shift}"],
                met * math.sin(e["pfmetphi"]) + e[f"metycorr{source}{shift}"],
            )
        yield f"{source}_{shift}" if shift else source, pt, met, float(weight)


def classify_jet_tag(e):
    if e[JET_PREFIX + "deepdoubleb"] >= 0.75:
        return "bb"
    is_charm = (
        e[JET_PREFIX + "deepdoublec"] >= 0.75 and e[JET_PREFIX + "deepdoublecvb"] >= 0.5
    )
    return "cc" if is_charm else "untagged"


def angle(phi1, phi2):
    return (
        math.nan
        if math.isnan(phi1 - phi2)
        else abs(math.remainder(phi1 - phi2, math.tau))
    )


def classify_boson_match(e):
    if e[JET_PREFIX + "ishadronicv"] != 1 or math.isnan(
        e["genvpt"] + e["genvphi"] + e["genvmass"]
    ):
        return "no_boson"
    if math.isnan(e[JET_PREFIX + "pt"] + e[JET_PREFIX + "phi"]):
        return "no_jet"
    if angle(e[JET_PREFIX + "phi"], e["genvphi"]) >= 0.8:
        return "far"
    pt_matches = abs(e[JET_PREFIX + "pt"] - e["genvpt"]) < e["genvpt"] / 2
    mass_matches = abs(e[JET_PREFIX + "msd"] - e["genvmass"]) < e["genvmass"] / 4
    return "matched" if pt_matches and mass_matches else "partial"


def compute_histogram_bins(e, pt, met, is_nominal):
    """Return the event's bin index for each histogram filled under this variation."""
    e3 = e["ak8puppijet1_e3_v1_sdb1"]
    axes = {
        "jet_mass": (e[JET_PREFIX + "msd"], 20, 40, 240),
        "jet_pt": (pt, 16, 400, 1200),
        "met": (met, 20, 0, 200),
    }
    if is_nominal:
        axes |= {
            "jet_eta": (e[JET_PREFIX + "eta"], 20, -2.5, 2.5),
            "jet_n2": (e[JET_PREFIX + "n2sdb1"], 15, 0, 0.3),
            "jet_bb_score": (e[JET_PREFIX + "deepdoubleb"], 20, 0, 1),
            "narrow_jets": (e["nak4puppijetspt30"], 10, 0, 10),
            "pileup": (e["npu"], 16, 0, 80),
            "second_jet_mass": (e["ak8puppijet1_msd"], 20, 0, 300),
            "second_jet_tau32": (e["ak8puppijet1_tau32"], 20, 0, 1),
            "second_jet_n3": (
                e["ak8puppijet1_e4_v2_sdb1"] / (e3**2 or math.nan),
                20,
                0,
                5,
            ),
            "second_jet_angle": (
                angle(e["ak8puppijet1_phi"], e[JET_PREFIX + "phi"]),
                16,
                0,
                3.2,
            ),
        }
    return {
        name: (
            n + 2
            if math.isnan(x)
            else sum(low + (high - low) * k / n <= x for k in range(n + 1))
        )
        for name, (x, n, low, high) in axes.items()
    }


def test_analysis_matches_reference_event_loop(spark, standard_tables):
    catalog, cells, menu = (
        pq.read_table(f"{standard_tables}/{name}.parquet").to_pylist()
        for name in ("dataset_catalog", "corrections", "trigger_menu")
    )
    catalog = {row["dataset"]: row for row in catalog}
    expected = defaultdict(list)
    for dataset, e in load_stored_events(standard_tables):
        region = classify_region(e)
        if region is None or math.isnan(e["triggerbits"]):
            continue
        names = wide_jet.TRIGGERS[
            "jet_trigger" if region == "signal" else "muon_trigger"
        ]
        triggers = [
            m for m in menu if m["runnum"] == e["runnum"] and m["trigger_name"] in names
        ]
        if not any(e["triggerbits"] >> m["bit_index"] & 1 for m in triggers):
            continue
        nominal_only = [("nominal", e[JET_PREFIX + "pt"], e["pfmet"], 1.0)]
        is_data = catalog[dataset]["kind"] == "data"
        process = catalog[dataset]["process"]
        for name, pt, met, weight in (
            nominal_only if is_data else compute_variations(e, cells)
        ):
            if (pt >= 450 and met < 140) if region == "signal" else pt >= 400:
                labels = (
                    process or "unknown",
                    region,
                    classify_jet_tag(e),
                    classify_boson_match(e),
                    name,
                )
                for cell in compute_histogram_bins(
                    e, pt, met, name == "nominal"
                ).items():
                    expected[*labels, *cell].append(weight)

    histograms = wide_jet.full_wide_jet_analysis(spark, standard_tables)
    assert {key[1] for key in expected} == {"signal", "muon"}
    assert len({key[2] for key in expected}) == 3 <= len({key[3] for key in expected})
    expected_rows = [
        (*key, len(w), sum(w), sum(x * x for x in w)) for key, w in expected.items()
    ]
    assert_rows(histograms, expected_rows)

    nominal = histograms.filter("variation = 'nominal'")
    entries = nominal.groupBy("histogram").agg(F.sum("n")).collect()
    assert len(entries) == 12 and len({total for _, total in entries}) == 1


def test_analysis_reads_each_chunk_once(spark, awkward_tables, count_reads):
    store = LongStore(spark, f"{awkward_tables}/column_records.parquet")
    reads = count_reads(LongStore)
    wide_jet.full_wide_jet_analysis(spark, awkward_tables)
    assert reads.value == store.chunk_keys(ANALYSIS_COLUMNS).distinct().count()


def test_scan_is_pruned_to_analysis_columns(spark, standard_tables, capsys):
    names = ("collisions", "dataset_catalog", "corrections", "trigger_menu")
    wide_jet.wide_jet_histograms(*read_tables(spark, standard_tables, *names)).explain(
        "formatted"
    )
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*pfmet.*)>", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {"dataset", *ANALYSIS_COLUMNS}


def test_end_to_end_fit_recovers_injected_signal(spark, standard_tables, tmp_path):
    names = ("collisions", "dataset_catalog", "corrections")
    events, catalog, corrections = read_tables(spark, standard_tables, *names)
    # Build pseudo-data from one copy of the simulated background and two copies of the signal.
    simulated = filter_by_kind(events, catalog, "signal", "background").withColumn(
        "scale1fb", lit(1.0)
    )
    injected = simulated.union(simulated.filter("kind = 'signal'"))
    data = injected.withColumn(
        "dataset", lit(catalog.filter("kind = 'data'").first().dataset)
    )
    tables = simulated.union(data).drop("kind"), catalog, corrections.limit(0)
    for name, table in zip(names, tables):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    fitted = {
        row.parameter: row
        for row in wide_jet.fit_signal_strength(spark, tmp_path).collect()
    }
    strength = fitted["signal_strength"]
    assert (
        strength.estimate == pytest.approx(2, abs=0.01)
        and 1 < strength.low < strength.high < 3
    )
    assert fitted["jes"].estimate == pytest.approx(0, abs=0.01)


def fit(frame, observed, variance=1e-9, **shifted_background):
    yields = {("data", "nominal"): observed, ("signal", "nominal"): SIGNAL}
    for variation, values in {"nominal": BACKGROUND, **shifted_background}.items():
        yields["background", variation] = values
    rows = [
        (*key, "r", k, y, variance) for key in yields for k, y in enumerate(yields[key])
    ]
    systematics = ["shape"] if shifted_background else []
    fitted = fit_signal_strength(
        frame(TEMPLATES_SCHEMA, rows), ["region"], ["bin"], systematics
    )
    return {row.parameter: row for row in fitted.collect()}


def test_fit_recovers_injected_signal_and_poisson_interval(frame):
    observed = 2 * SIGNAL + 1.5 * BACKGROUND
    fitted = fit(frame, observed, variance=1e-3)
    strength = fitted["signal_strength"]
    assert strength.estimate == pytest.approx(2, abs=1e-3)
    assert fitted["background_scale_r"].estimate == pytest.approx(1.5, abs=1e-3)

    def profile_nll(mu):
        expected = mu * SIGNAL + np.linspace(1, 2, 5001)[:, None] * BACKGROUND
        return (expected - observed * np.log(expected)).sum(axis=1).min()

    for bound in (strength.low, strength.high):
        assert profile_nll(bound) - profile_nll(2) == pytest.approx(0.5, abs=1e-3)


def test_systematics_and_limited_mc_statistics_widen_interval(frame):
    def fit_interval_width(**options):
        strength = fit(frame, SIGNAL + BACKGROUND, **options)["signal_strength"]
        assert strength.low < 1 < strength.high
        return strength.high - strength.low

    signal_like_shifts = {
        "shape_up": BACKGROUND + SIGNAL,
        "shape_down": BACKGROUND - SIGNAL,
    }
    assert (
        min(
            fit_interval_width(**signal_like_shifts), fit_interval_width(variance=900.0)
        )
        > 1.5 * fit_interval_width()
    )


def test_fit_includes_bins_and_regions_without_background(frame):
    yields = {
        "r": {
            "data": [3, 400, 7, 360, 2],
            "background": [0, 400, -1, 300, 0],
            "signal": [1, 0, 5, 50, -1],
        },
        "bare": {"data": [4], "signal": [1]},
        "empty": {"background": [2]},
    }
    rows = [
        (kind, "nominal", region, k, float(y), 1e-3)
        for region, yields_by_kind in yields.items()
        for kind, values in yields_by_kind.items()
        for k, y in enumerate(values)
    ]
    fitted = fit_signal_strength(
        frame(TEMPLATES_SCHEMA, rows), ["region"], ["bin"], []
    ).collect()
    assert {row.parameter: (row.events, row.status) for row in fitted} == {
        "signal_strength": (776, "converged"),
        "background_scale_r": (772, "converged"),
        "background_scale_bare": (4, "converged"),
        "background_scale_empty": (0, "at zero"),
    }
    # With no observed events, an expected yield of 0.5 raises the negative log-likelihood by 0.5.
    (empty_region_row,) = (row for row in fitted if row.status == "at zero")
    assert empty_region_row[1:4] == pytest.approx((0, 0, 0.25), abs=1e-3)


def test_fit_reports_not_converged_at_max_steps(frame, monkeypatch):
    monkeypatch.setattr("eventloom.stats.likelihood.MAX_STEPS", 1)
    assert (
        fit(frame, 2 * SIGNAL + 1.5 * BACKGROUND)["signal_strength"].status
        == "not converged"
    )
