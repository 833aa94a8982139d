"""DuckDB SQL equivalents of the plans in ``selections``."""

from eventloom.plans.common_sql import EVENTS, SUMS, bin_index

_CUTS = f"""{EVENTS},
cuts AS (
    SELECT *, coalesce(isfinite(pt) AND pt >= 450, false) AS pt_ok,
           coalesce(isfinite(mass) AND mass >= 40, false) AS mass_ok,
           coalesce(isfinite(met) AND met < 140, false) AS met_ok,
           coalesce(isfinite(tag) AND tag >= 0.75, false) AS tag_ok
    FROM events)"""

CUTFLOW_SQL = f"""
WITH {_CUTS},
verdicts AS (
    SELECT dataset, w, [coalesce(passed, false) FOR passed IN [
        true, passjson = 1, pt_ok AND abs(ak8puppijet0_eta) < 2.5, mass_ok,
        neleloose = 0 AND nmuloose = 0 AND ntau = 0, met_ok, tag_ok]] AS passed
    FROM cuts),
steps AS (
    SELECT dataset, step, w, passed[step + 1] AS alone, list_bool_and(passed[:step + 1]) AS so_far
    FROM verdicts, range(7) AS numbers(step))
SELECT dataset, step::INT AS step,
       ['all', 'quality', 'jet', 'mass', 'leptons', 'met', 'tag'][step + 1] AS cut_name,
       count(*) FILTER (so_far) AS n, sum(if(so_far, w, 0)) AS sumw,
       sum(if(so_far, w * w, 0)) AS sumw2, count(*) FILTER (alone) AS n_alone
FROM steps GROUP BY ALL
"""

N_MINUS_ONE_HISTOGRAMS_SQL = f"""
WITH {_CUTS},
fills AS (
    SELECT dataset, 'pt' AS quantity, {bin_index("pt", 0, 50)} AS bin, w
    FROM cuts WHERE mass_ok AND met_ok AND tag_ok
    UNION ALL SELECT dataset, 'mass', {bin_index("mass", 0, 10)}, w
    FROM cuts WHERE pt_ok AND met_ok AND tag_ok
    UNION ALL SELECT dataset, 'met', {bin_index("met", 0, 10)}, w
    FROM cuts WHERE pt_ok AND mass_ok AND tag_ok
    UNION ALL SELECT dataset, 'tag', {bin_index("tag", 0, 0.0625)}, w
    FROM cuts WHERE pt_ok AND mass_ok AND met_ok)
SELECT dataset, quantity, bin, {SUMS} FROM fills GROUP BY ALL
"""

SCAN_CUTS_SQL = f"""
WITH {EVENTS},
taken AS (
    SELECT kind, w, pt, tag, n2 FROM events
    WHERE kind IN ('signal', 'background') AND isfinite(pt) AND isfinite(tag) AND isfinite(n2)),
grid AS (
    SELECT a::INT AS pt_min, b / 16 AS tag_min, c / 16 AS n2_max
    FROM range(300, 800, 50) AS pts(a), range(16) AS tags(b), range(1, 9) AS n2s(c)),
yields AS (
    SELECT pt_min, tag_min, n2_max, count(w) AS n, sum(if(kind = 'signal', w, 0)) AS signal_sumw,
           sum(if(kind = 'background', w, 0)) AS background_sumw
    FROM grid LEFT JOIN taken ON pt >= pt_min AND tag >= tag_min AND n2 < n2_max GROUP BY ALL)
SELECT *, CASE WHEN background_sumw > 0 THEN signal_sumw / sqrt(background_sumw) END AS significance
FROM yields
"""

WRITE_SKIMS_SQL = f"""
WITH {_CUTS},
offered AS (
    SELECT dataset, w, unnest(['hadronic', 'muon', 'tagged']) AS skim,
           unnest([pt_ok AND nmuloose = 0,
                   nmuloose = 1 AND isfinite(vmuoloose0_pt) AND vmuoloose0_pt >= 55,
                   tag_ok]) AS kept
    FROM cuts)
SELECT skim, dataset, count(*) AS n_before, sum(w) AS sumw_before, count(*) FILTER (kept) AS n,
       sum(if(kept, w, 0)) AS sumw
FROM offered GROUP BY ALL
"""

HARDEST_EVENTS_SQL = """
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY ak8puppijet0_pt DESC, file_id, entry)::INT
           AS place,
       file_id, entry, runnum, lumisec, evtnum, ak8puppijet0_pt
FROM collisions WHERE isfinite(ak8puppijet0_pt) QUALIFY place <= 20
"""

_NARROW_JETS = " UNION ALL ".join(
    f"""SELECT file_id, entry, {k} AS jet, ak4puppijet{k}_pt::DOUBLE AS pt,
            ak4puppijet{k}_dphi08::DOUBLE AS angle, ak4puppijet{k}_deepcsvb::DOUBLE AS b,
            ak4puppijet{k}_deepcsvbb::DOUBLE AS bb
        FROM collisions""" for k in range(4)
)

OPPOSITE_JET_BTAG_SQL = f"""
WITH opposite AS (
    SELECT * FROM ({_NARROW_JETS})
    WHERE isfinite(pt) AND isfinite(angle) AND isfinite(b) AND isfinite(bb)
      AND pt > 30 AND abs(angle) > pi() / 2)
SELECT file_id, entry, count(jet)::INT AS n_opposite, coalesce(sum(pt), 0) AS opposite_ht,
       max(b + bb) AS best_score, first(jet ORDER BY b + bb DESC, jet) AS best_jet
FROM collisions LEFT JOIN opposite USING (file_id, entry) GROUP BY ALL
"""

MATCH_GENERATED_BOSON_SQL = f"""
WITH {EVENTS}
SELECT dataset,
       CASE WHEN (isfinite(genvpt) AND isfinite(genvphi) AND isfinite(genvmass)) IS NOT TRUE
                THEN 'no_boson'
            WHEN (isfinite(pt) AND isfinite(ak8puppijet0_phi) AND isfinite(mass)) IS NOT TRUE
                THEN 'no_jet'
            WHEN cos(ak8puppijet0_phi::DOUBLE - genvphi) <= cos(0.8) THEN 'far'
            WHEN abs(pt - genvpt) < genvpt::DOUBLE / 2
                 AND abs(mass - genvmass) < genvmass::DOUBLE / 4 THEN 'matched'
            ELSE 'partial' END AS category,
       count(*) AS n, sum(w) AS sumw
FROM events GROUP BY ALL
"""
