"""DuckDB reference queries for the plans in ``calibration``."""

from eventloom.plans.common_sql import EVENTS, clamped_floor

ATTACH_SIDE_INPUT_SQL = f"""
WITH {EVENTS},
matches AS (
    SELECT file_id, entry, max(correction_id) AS correction_id FROM events JOIN corrections
    ON coalesce(x_low, '-inf') <= mass AND mass < coalesce(x_high, 'inf')
       AND coalesce(y_low, '-inf') <= pt AND pt < coalesce(y_high, 'inf')
    WHERE correction = 'trigger' AND isfinite(mass) AND isfinite(pt) GROUP BY ALL)
SELECT file_id, entry, correction_id, coalesce(c.factor, 1) AS factor,
       coalesce(c.factor_up, c.factor, 1) AS factor_up,
       coalesce(c.factor_down, c.factor, 1) AS factor_down
FROM collisions LEFT JOIN matches USING (file_id, entry)
LEFT JOIN corrections c USING (correction_id)
"""

NORMALISE_TO_LUMINOSITY_SQL = f"""
WITH {EVENTS}
SELECT file_id, entry, dataset,
       CASE WHEN kind = 'data' THEN 1
            WHEN isfinite(xsec_pb) AND sum(w) OVER whole > 0
                THEN w * xsec_pb * 40000 / sum(w) OVER whole END AS norm_weight
FROM events WINDOW whole AS (PARTITION BY dataset)
"""

PILEUP_REWEIGHTING_SQL = f"""
WITH {EVENTS},
used AS (
    SELECT dataset, kind, {clamped_floor("npu::DOUBLE / 2", 39)} AS bin FROM events WHERE isfinite(npu)),
recorded AS (
    SELECT bin, count(*) / sum(count(*)) OVER () AS share
    FROM used WHERE kind = 'data' GROUP BY bin),
simulated AS (
    SELECT dataset, bin, count(*) AS n, n / sum(n) OVER (PARTITION BY dataset) AS sim_share
    FROM used WHERE kind IN ('signal', 'background') GROUP BY dataset, bin)
SELECT dataset, bin, n, sim_share, coalesce(share, 0) AS data_share,
       data_share / sim_share AS factor
FROM simulated LEFT JOIN recorded USING (bin)
"""

RAKE_WEIGHTS_SQL = f"""
WITH RECURSIVE {EVENTS},
cells AS (
    SELECT [{clamped_floor("npu::DOUBLE / 10", 5)}, {clamped_floor("(pt - 300) / 100", 5)},
            {clamped_floor("nak4puppijetspt30", 5)}] AS bins,
           count(*) FILTER (kind = 'background') AS n, count(*) FILTER (kind = 'data') AS target
    FROM events WHERE isfinite(npu) AND isfinite(pt) AND nak4puppijetspt30 IS NOT NULL
    GROUP BY ALL),
raked AS (
    SELECT 0 AS step, bins, n, target, 1::DOUBLE AS factor FROM cells
    UNION ALL
    SELECT step + 1, bins, n, target,
           factor * coalesce(sum(target) OVER margin / nullif(sum(n * factor) OVER margin, 0), 1)
    FROM raked WHERE step < 60 WINDOW margin AS (PARTITION BY bins[step % 3 + 1]))
SELECT bins[1] AS npu_bin, bins[2] AS pt_bin, bins[3] AS jets_bin, n AS n_background, factor
FROM raked WHERE step = 60 AND n > 0
"""

DECORRELATE_SUBSTRUCTURE_SQL = f"""
WITH {EVENTS},
taken AS (
    SELECT *, [floor(pt / 100), floor(2 * ln(mass / pt))] AS cell FROM events
    WHERE isfinite(n2) AND pt >= 300 AND pt < 1500 AND mass >= 10 AND mass < 400),
reached AS (
    SELECT cell, n2 FROM taken WHERE process = 'multijet' AND isfinite(scale1fb) AND scale1fb > 0
    QUALIFY 4 * sum(w) OVER (PARTITION BY cell ORDER BY n2) >= sum(w) OVER (PARTITION BY cell)),
quantiles AS (SELECT cell, min(n2) AS threshold FROM reached GROUP BY cell)
SELECT file_id, entry, threshold, n2 - threshold AS n2_shifted
FROM taken LEFT JOIN quantiles USING (cell)
"""

CLIPPED_JET_RESPONSE_SQL = f"""
WITH RECURSIVE responses AS (
    SELECT {clamped_floor("abs(ak8puppijet0_eta::DOUBLE) * 2", 5)} AS eta_bin,
           {clamped_floor("genvpt::DOUBLE / 200", 5)} AS pt_bin, ak8puppijet0_pt::DOUBLE / genvpt AS x
    FROM collisions
    WHERE isfinite(ak8puppijet0_pt) AND isfinite(ak8puppijet0_eta) AND isfinite(genvpt)
      AND genvpt > 0),
kept AS (
    SELECT 0 AS step, eta_bin, pt_bin, count(*) OVER (PARTITION BY eta_bin, pt_bin) AS n, x
    FROM responses
    UNION ALL
    SELECT step + 1, eta_bin, pt_bin, n, x FROM kept WHERE step < 10
    WINDOW cell AS (PARTITION BY eta_bin, pt_bin)
    QUALIFY abs(x - avg(x) OVER cell) <= 2.5 * stddev_pop(x) OVER cell
            OR min(x) OVER cell = max(x) OVER cell)
SELECT eta_bin, pt_bin, n, count(*) AS n_kept, avg(x) AS mean_response, stddev_pop(x) AS width
FROM kept WHERE step = 10 GROUP BY ALL
"""
