"""DuckDB reference queries for the plans in ``recorded_data``."""

from eventloom.plans.common_sql import EVENTS, bin_index

# One row per (event, trigger) pair, for the triggers in the menu of the event's run.
_DECISIONS = """decisions AS (
    SELECT file_id, entry, dataset, trigger_name,
           bool_or((triggerbits >> bit_index) & 1 = 1) AS fired
    FROM collisions JOIN trigger_menu USING (runnum) WHERE triggerbits IS NOT NULL GROUP BY ALL)"""

DROP_REPEATED_COLLISIONS_SQL = f"""
WITH {EVENTS}
SELECT file_id, entry, dataset, count(*) OVER copies AS n_copies
FROM events WHERE runnum IS NOT NULL AND lumisec IS NOT NULL AND evtnum IS NOT NULL
WINDOW copies AS (PARTITION BY if(kind = 'data', NULL, dataset), runnum, lumisec, evtnum)
QUALIFY row_number() OVER (copies ORDER BY file_id, entry) = 1
UNION ALL
SELECT file_id, entry, dataset, 1 FROM events
WHERE runnum IS NULL OR lumisec IS NULL OR evtnum IS NULL
"""

APPLY_LUMI_MASK_SQL = f"""
WITH {EVENTS},
judged AS (
    SELECT dataset, coalesce(runnum, -1) AS runnum, coalesce(passjson = 1, false) AS flagged,
           EXISTS (FROM certified_lumis r
                   WHERE r.runnum = e.runnum AND first_lumisec <= lumisec
                     AND (last_lumisec IS NULL OR lumisec <= last_lumisec)) AS certified
    FROM events e WHERE kind = 'data')
SELECT dataset, runnum, count(*) AS n_events, count(*) FILTER (certified) AS n_certified,
       count(*) FILTER (certified AND NOT flagged) AS n_gained,
       count(*) FILTER (flagged AND NOT certified) AS n_lost
FROM judged GROUP BY ALL
"""

PROCESSED_LUMI_RANGES_SQL = f"""
WITH {EVENTS},
placed AS (
    SELECT dataset, runnum, lumisec, file_id,
           lumisec - dense_rank() OVER (PARTITION BY dataset, runnum ORDER BY lumisec) AS stretch
    FROM events WHERE kind = 'data' AND runnum IS NOT NULL AND lumisec IS NOT NULL)
SELECT dataset, runnum, min(lumisec) AS first_lumisec, max(lumisec) AS last_lumisec,
       count(*) AS n_events, count(DISTINCT file_id) AS n_files
FROM placed GROUP BY dataset, runnum, stretch
"""

COMPARE_RUN_SHAPES_SQL = f"""
WITH {EVENTS},
counts AS (
    SELECT runnum, met, count(*) AS k FROM events
    WHERE kind = 'data' AND runnum IS NOT NULL AND isfinite(met) GROUP BY ALL),
pool AS (
    SELECT met, sum(sum(k)) OVER (ORDER BY met) / sum(sum(k)) OVER () AS share
    FROM counts GROUP BY met),
runs AS (SELECT runnum, sum(k)::BIGINT AS n FROM counts GROUP BY ALL),
gaps AS (
    SELECT runnum, n, sum(coalesce(k, 0)) OVER (PARTITION BY runnum ORDER BY met) / n - share AS gap
    FROM (FROM runs, pool) LEFT JOIN counts USING (runnum, met))
SELECT runnum, n, max(abs(gap)) AS distance FROM gaps GROUP BY ALL
"""

TRIGGER_COUNTS_SQL = f"""
WITH {_DECISIONS},
counted AS (SELECT *, sum(fired::INT) OVER (PARTITION BY file_id, entry) AS total FROM decisions)
SELECT dataset, trigger_name, count(*) AS n_active, count(*) FILTER (fired) AS n_fired,
       count(*) FILTER (fired AND total = 1) AS n_only
FROM counted GROUP BY ALL
"""

TRIGGER_EFFICIENCY_SQL = f"""
WITH {EVENTS}, {_DECISIONS},
taken AS (
    SELECT file_id, entry, bool_or(trigger_name = 'widejet_pt500') AS passed
    FROM decisions WHERE fired GROUP BY ALL HAVING bool_or(trigger_name = 'muon_pt50')),
counts AS (
    SELECT kind, {bin_index("pt", 300, 25)} AS bin, count(*) AS n, count(*) FILTER (passed) AS n_pass
    FROM events JOIN taken USING (file_id, entry)
    WHERE kind IS NOT NULL AND isfinite(pt) GROUP BY ALL)
SELECT *, n_pass / n AS efficiency,
       (n_pass + 0.5 - sqrt(n_pass * (n - n_pass) / n + 0.25)) / (n + 1) AS eff_low,
       (n_pass + 0.5 + sqrt(n_pass * (n - n_pass) / n + 0.25)) / (n + 1) AS eff_high
FROM counts
"""
