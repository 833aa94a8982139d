"""DuckDB reference queries for the plans in ``loading``."""

from eventloom.plans.common_sql import EVENTS, SAMPLES, SUMS, WEIGHT, bin_index
from eventloom.schema import ANALYSIS_COLUMNS

AUDIT_MANIFESTS_SQL = f"""
WITH {SAMPLES},
facts AS (
    SELECT sample_set, dataset, declared_entries,
           (SELECT count(*) FROM collisions c WHERE c.file_id = f.file_id) AS size,
           count(*) OVER (PARTITION BY sample_set, file_id) AS owners
    FROM files f JOIN source_files USING (file_id)),
listed AS (
    SELECT sample_set, dataset, count(*) AS n_listed,
           count(DISTINCT path) FILTER (file_id IS NULL) AS n_unknown
    FROM mentions LEFT JOIN source_files USING (path) GROUP BY ALL)
SELECT sample_set, dataset, coalesce(any_value(n_listed), 0) AS n_listed, count(size) AS n_files,
       coalesce(any_value(n_unknown), 0) AS n_unknown, count(*) FILTER (owners > 1) AS n_shared,
       count(*) FILTER (size = 0) AS n_empty,
       count(*) FILTER (declared_entries <> size) AS n_miscounted,
       coalesce(sum(size), 0)::BIGINT AS n_events
FROM (SELECT DISTINCT sample_set, dataset FROM lists)
LEFT JOIN listed USING (sample_set, dataset) LEFT JOIN facts USING (sample_set, dataset)
GROUP BY sample_set, dataset
"""

REPLACE_STORE_SQL = f"""
WITH {SAMPLES}
SELECT dataset, file_id, count(*) AS n_events, min(entry) AS first_entry, max(entry) AS last_entry
FROM samples
WHERE sample_set = (
    SELECT if(bool_or(map_contains(sets, 'muon_control')), 'muon_control', 'test_skim') FROM bodies)
GROUP BY ALL
"""

UPSERT_DATASETS_SQL = f"""
WITH {SAMPLES},
loads AS (
    SELECT dataset, sample_set, count(DISTINCT file_id) AS n_files, count(*) AS n_events,
           list_position(['test_skim', 'signal_scan', 'muon_control'], sample_set) AS turn
    FROM samples GROUP BY dataset, sample_set)
SELECT * EXCLUDE (turn) FROM loads QUALIFY turn = max(turn) OVER (PARTITION BY dataset)
"""

RESUME_INGEST_SQL = f"""
WITH {SAMPLES}
SELECT dataset, (ordinal // 256)::INT AS chunkindex, count(*)::INT AS n_events,
       arg_min(file_id, ordinal) AS first_file_id, arg_min(entry, ordinal) AS first_entry,
       arg_max(file_id, ordinal) AS last_file_id, arg_max(entry, ordinal) AS last_entry
FROM samples WHERE sample_set = 'test_skim' GROUP BY ALL
"""

INGEST_LATE_FILES_SQL = """
WITH loaded AS (
    SELECT dataset, file_id, entry, if(arrived_at < TIMESTAMP '2024-05-01', 1, 2) AS load_number
    FROM collisions LEFT JOIN source_files USING (file_id)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, load_number ORDER BY file_id, entry) - 1 AS k
    FROM loaded),
chunks AS (
    SELECT dataset, load_number, k // 256 AS piece, count(*)::INT AS n_events,
           arg_min(file_id, k) AS first_file_id, arg_min(entry, k) AS first_entry
    FROM numbered GROUP BY ALL)
SELECT dataset,
       (row_number() OVER (PARTITION BY dataset ORDER BY load_number, piece) - 1)::INT
           AS chunkindex,
       load_number, n_events, first_file_id, first_entry
FROM chunks
"""

INGEST_DERIVE_ANALYSE_SQL = f"""
WITH {SAMPLES},
loaded AS (
    SELECT dataset, ak4puppijet1_dphi08::DOUBLE + npholoose AS derived, {WEIGHT} AS w
    FROM samples WHERE sample_set = 'test_skim')
SELECT dataset, {bin_index("derived", -4, 0.5)} AS bin, {SUMS} FROM loaded GROUP BY ALL
"""

STORE_OVERWRITE_SQL = f"""
WITH {EVENTS}
SELECT dataset, count(DISTINCT file_id) AS n_files, count(*) AS n_events
FROM events WHERE kind = 'data' GROUP BY ALL
"""

STORE_SCAN_SQL = """
SELECT file_id, entry, dataset, ak8puppijet0_pt, triggerbits FROM collisions
WHERE dataset IN ('jetstream_era_d', 'multijet_ht0700', '007', 'no_such_dataset')
"""

STORE_APPEND_SQL = f"""
WITH {EVENTS}
SELECT file_id, entry, dataset, pfmet,
       if(kind = 'signal', abs(ak4puppijet1_dphi08), ak4puppijet1_dphi08)::DOUBLE + npholoose
           AS derived,
       if(kind = 'signal', 2, 1) AS version
FROM events
"""

COMPACT_EVENT_STORE_SQL = """
SELECT dataset, count(*) AS n_events, count(*) FILTER (isfinite(x)) AS n_derived,
       sum(x) FILTER (isfinite(x)) AS sum_derived
FROM (SELECT dataset, ak4puppijet1_dphi08::DOUBLE + npholoose AS x FROM collisions) GROUP BY ALL
"""

DERIVE_LATE_FILES_SQL = """
SELECT file_id, entry, dataset, pfmet, ak4puppijet1_dphi08::DOUBLE + npholoose AS derived,
       if(arrived_at < TIMESTAMP '2024-05-01', 1, 2) AS derive_run
FROM collisions LEFT JOIN source_files USING (file_id)
"""

INGEST_LONG_ANALYSE_SQL = f"""
WITH {SAMPLES},
loaded AS (
    SELECT dataset, ordinal, ak8puppijet0_msd::DOUBLE AS mass, {WEIGHT} AS w,
           len([x FOR x IN [{", ".join(ANALYSIS_COLUMNS)}]::DOUBLE[] IF isfinite(x)]) AS finite
    FROM samples WHERE sample_set = 'test_skim')
SELECT dataset, {bin_index("mass", 40, 10)} AS bin, count(*) AS n,
       count(DISTINCT ordinal // 500000) AS n_chunks, sum(ordinal % 500000)::BIGINT AS sum_pos,
       sum(finite)::BIGINT AS n_finite, sum(w) AS sumw
FROM loaded GROUP BY ALL
"""
