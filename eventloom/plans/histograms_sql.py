"""DuckDB reference queries for the plans in ``histograms``."""

from eventloom.plans.common_sql import EVENTS, SUMS, bin_index

FILL_HISTOGRAM_SQL = f"""
WITH {EVENTS} SELECT dataset, {bin_index("mass", 40, 10)} AS bin, {SUMS} FROM events GROUP BY ALL
"""

RESULT_SAVE_SQL = f"""
WITH {EVENTS}
SELECT process, {bin_index("mass", 40, 10)} AS bin, {SUMS}
FROM events WHERE isfinite(pt) AND pt >= 450 GROUP BY ALL
"""

FILL_FIT_TEMPLATES_SQL = f"""
WITH {EVENTS},
kept AS (
    SELECT process, if(tag >= 0.75, 'pass', 'fail') AS tag_region, w,
           len([edge FOR edge IN [450, 500, 550, 650, 800] IF edge <= pt]) AS pt_bin,
           {bin_index("mass", 40, 10)} AS mass_bin
    FROM events WHERE pt >= 450 AND pt < 1200 AND mass >= 40 AND mass < 240 AND isfinite(tag)),
grid AS (
    FROM (SELECT DISTINCT process FROM kept), unnest(['pass', 'fail']) AS t(tag_region),
         range(1, 6) AS p(pt_bin), range(1, 21) AS m(mass_bin))
SELECT process, tag_region, pt_bin::INT AS pt_bin, mass_bin::INT AS mass_bin, count(w) AS n,
       coalesce(sum(w), 0) AS sumw, coalesce(sum(w * w), 0) AS sumw2
FROM grid NATURAL LEFT JOIN kept GROUP BY ALL
"""

PROFILE_HISTOGRAM_SQL = f"""
WITH {EVENTS}
SELECT dataset, {bin_index("npu", 0, 5, 16)} AS bin, count(*) AS n, avg(met) AS mean_met,
       stddev_samp(met) AS stddev_met, sum(w * met) / nullif(sum(w), 0) AS weighted_mean_met
FROM events WHERE isfinite(npu) AND isfinite(met) GROUP BY ALL
"""

_ENERGY_SHIFTS = "".join(f"""
    UNION ALL
    SELECT dataset, '{shift}', w, ak8puppijet0_pt_{shift},
           sqrt((met * cos(angle) + metxcorr{shift}) ** 2
                + (met * sin(angle) + metycorr{shift}) ** 2)
    FROM angled""" for shift in ("jesup", "jesdown", "jerup", "jerdown"))

ENERGY_SHIFT_HISTOGRAMS_SQL = f"""
WITH {EVENTS},
angled AS (SELECT *, CASE WHEN isfinite(pfmetphi) THEN pfmetphi::DOUBLE END AS angle FROM events),
shifted AS (SELECT dataset, 'nominal' AS variation, w, pt, met FROM events {_ENERGY_SHIFTS})
SELECT dataset, variation, {bin_index("pt", 450, 50, 15)} AS bin, {SUMS}
FROM shifted WHERE isfinite(pt) AND isfinite(met) AND pt >= 450 AND met < 144 GROUP BY ALL
"""

WEIGHT_SHIFT_HISTOGRAMS_SQL = f"""
WITH {EVENTS},
lookups AS (
    SELECT file_id, entry, dataset, mass, w, unnest(['pileup', 'boson_pt']) AS name,
           unnest([npu, genvpt])::DOUBLE AS x
    FROM events WHERE kind IN ('signal', 'background')),
matched AS (
    SELECT * FROM lookups LEFT JOIN corrections
    ON correction = name AND isfinite(x)
       AND coalesce(x_low, '-inf') <= x AND x < coalesce(x_high, 'inf')
    QUALIFY row_number() OVER (PARTITION BY file_id, entry, name ORDER BY correction_id DESC) = 1),
varied AS (
    SELECT dataset, variation, mass, any_value(w) * product(coalesce(
        CASE variation WHEN name || '_up' THEN factor_up WHEN name || '_down' THEN factor_down END,
        factor, 1)) AS w
    FROM matched,
         unnest(['nominal', 'pileup_up', 'pileup_down', 'boson_pt_up', 'boson_pt_down'])
             AS variations(variation)
    GROUP BY file_id, entry, dataset, variation, mass)
SELECT dataset, variation, {bin_index("mass", 40, 10)} AS bin, {SUMS} FROM varied GROUP BY ALL
"""
