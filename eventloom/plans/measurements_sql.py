"""DuckDB reference queries for the exact plans in ``measurements``."""

from eventloom.plans.common_sql import EVENTS, bin_index, clamped_floor

MUON_REGION_COMPARISON_SQL = f"""
WITH {EVENTS},
taken AS (
    SELECT kind, if(kind = 'background', w, 0) AS w, {bin_index("mass", 40, 20, 10)} AS bin FROM events
    WHERE nmuloose = 1 AND isfinite(vmuoloose0_pt) AND vmuoloose0_pt >= 55),
counts AS (
    SELECT bin::INT AS bin, count(*) FILTER (kind = 'data') AS n_data, coalesce(sum(w), 0) AS sumw,
           coalesce(sum(w * w), 0) AS sumw2
    FROM range(1, 11) AS bins(bin) LEFT JOIN taken USING (bin) GROUP BY ALL)
SELECT *, CASE WHEN sum(sumw) OVER () > 0 THEN sumw * sum(n_data) OVER () / sum(sumw) OVER () END
              AS expected,
       CASE WHEN expected > 0 THEN n_data / expected END AS ratio
FROM counts
"""

SIDEBAND_BACKGROUND_SQL = f"""
WITH {EVENTS},
taken AS (
    SELECT len([edge FOR edge IN [450, 500, 600, 800] IF edge <= pt])::INT AS pt_bin,
           tag >= 0.75 AS tagged, mass >= 110 AND mass < 140 AS inside
    FROM events
    WHERE kind = 'data' AND isfinite(pt) AND pt >= 450 AND mass >= 40 AND mass < 240
      AND isfinite(tag)),
counts AS (
    SELECT pt_bin, count(*) FILTER (tagged AND inside) AS n_a,
           count(*) FILTER (tagged AND NOT inside) AS n_b,
           count(*) FILTER (NOT tagged AND inside) AS n_c,
           count(*) FILTER (NOT tagged AND NOT inside) AS n_d
    FROM taken GROUP BY ALL)
SELECT *, CASE WHEN least(n_b, n_c, n_d) > 0 THEN n_b * n_c / n_d END AS predicted,
       CASE WHEN least(n_b, n_c, n_d) > 0 THEN predicted * sqrt(1 / n_b + 1 / n_c + 1 / n_d) END
           AS predicted_error
FROM counts
"""

TAGGER_ROC_SQL = f"""
WITH {EVENTS},
taken AS (
    SELECT tag, kind, if(kind = 'signal', w, 0) AS s, if(kind = 'background', w, 0) AS b
    FROM events WHERE kind IN ('signal', 'background') AND isfinite(tag))
SELECT DISTINCT ON (tag) tag::FLOAT AS threshold,
       count(*) FILTER (kind = 'signal') OVER above AS n_signal,
       count(*) FILTER (kind = 'background') OVER above AS n_background,
       CASE WHEN sum(s) OVER () > 0 THEN sum(s) OVER above / sum(s) OVER () END AS signal_eff,
       CASE WHEN sum(b) OVER () > 0 THEN sum(b) OVER above / sum(b) OVER () END AS background_eff
FROM taken WINDOW above AS (ORDER BY tag DESC)
"""

COLUMN_CORRELATIONS_SQL = f"""
WITH {EVENTS},
quantities AS (
    SELECT kind, file_id, entry, name, CASE WHEN isfinite(x) THEN x::DOUBLE END AS x
    FROM events UNPIVOT INCLUDE NULLS (x FOR name IN (
        pfmet, npu, ak8puppijet1_tau32, ak8puppijet0_pt, ak8puppijet0_eta, ak8puppijet0_msd,
        ak8puppijet0_n2sdb1, ak8puppijet0_deepdoubleb, ak8puppijet0_deepdoublec,
        ak8puppijet0_deepdoublecvb))
    WHERE kind IS NOT NULL)
SELECT kind, a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n,
       CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
            THEN corr(a.x, b.x) END AS correlation
FROM quantities a JOIN quantities b USING (kind, file_id, entry) WHERE a.name < b.name GROUP BY ALL
"""

UNFOLD_SPECTRUM_SQL = f"""
WITH RECURSIVE {EVENTS},
measured AS (
    SELECT kind, genvpt, {clamped_floor("(pt - 200) / 100", 9)} AS r FROM events WHERE isfinite(pt)),
migrations AS (
    SELECT r, {clamped_floor("(genvpt::DOUBLE - 200) / 100", 9)} AS t, count(*) AS k FROM measured
    WHERE kind IN ('signal', 'background') AND isfinite(genvpt) GROUP BY ALL),
response AS (
    SELECT r, t, sum(k) OVER (PARTITION BY t) AS n, k / n AS share,
           (SELECT count(*) FROM measured WHERE kind = 'data' AND r = m.r) AS d
    FROM migrations m),
estimates AS (
    SELECT 0 AS step, r, t, n, share, d, n::DOUBLE AS u FROM response
    UNION ALL
    SELECT step + 1, r, t, n, share, d, u * sum(if(f = 0, 0, share * d / f)) OVER (PARTITION BY t)
    FROM (SELECT *, sum(share * u) OVER (PARTITION BY r) AS f FROM estimates WHERE step < 4))
SELECT t AS true_bin, n::BIGINT AS n_simulated, any_value(u) AS unfolded
FROM estimates WHERE step = 4 GROUP BY ALL
"""

FIT_MASS_PEAK_SQL = f"""
WITH RECURSIVE {EVENTS},
masses AS (SELECT process, mass AS x FROM events WHERE mass >= 40 AND mass < 240),
fits AS (
    SELECT 0 AS step, process, count(*) AS n, 0.5::DOUBLE AS f, 110::DOUBLE AS m, 30::DOUBLE AS s
    FROM masses GROUP BY process HAVING n >= 20
    UNION ALL
    SELECT step + 1, process, n, least(greatest(avg(r), 0.001), 0.999), sum(r * x) / sum(r),
           sqrt(greatest(sum(r * x * x) / sum(r) - (sum(r * x) / sum(r)) ** 2, 4))
    FROM (SELECT step, process, n, x, exp(-(((x - m) / s) ** 2) / 2) / s / sqrt(2 * pi()) AS g,
                 f * g / (f * g + (1 - f) / 200) AS r
          FROM fits JOIN masses USING (process) WHERE step < 25)
    GROUP BY step, process, n)
SELECT process, n, f AS peak_share, m AS peak_mass, s AS peak_width FROM fits WHERE step = 25
"""
