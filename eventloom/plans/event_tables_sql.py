"""DuckDB reference queries for the plans in ``event_tables``."""

DERIVE_COLUMN_SQL = """
SELECT file_id, entry, dataset, ak4puppijet1_dphi08, npholoose,
       ak4puppijet1_dphi08::DOUBLE + npholoose AS derived
FROM collisions
"""

PREVIEW_SQL = f"{DERIVE_COLUMN_SQL} ORDER BY dataset, file_id, entry LIMIT 10"

CONFORM_SCHEMA_SQL = f"""
SELECT * REPLACE (derived::FLOAT AS derived) FROM ({DERIVE_COLUMN_SQL}) WHERE derived IS NOT NULL
"""

SELECT_FLAT_COLUMNS_SQL = """
WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM collisions) ON * INTO NAME column_name VALUE n_values)
SELECT column_name, (ordinal_position - 1)::INT AS column_pos,
       NOT (data_type LIKE '%]' OR data_type LIKE 'STRUCT%' OR data_type LIKE 'MAP%') AS kept,
       n_values
FROM information_schema.columns JOIN counts USING (column_name) WHERE table_name = 'collisions'
"""

ASSIGN_CHUNKS_SQL = """
SELECT file_id, entry, dataset, ((row_number() OVER line - 1) // 256)::INT AS chunkindex,
       ((row_number() OVER line - 1) % 256)::INT AS pos
FROM collisions WINDOW line AS (PARTITION BY dataset ORDER BY file_id, entry)
"""

PACK_CHUNKS_SQL = f"""
WITH numbered AS (
    SELECT dataset, chunkindex, pos,
           COLUMNS(* EXCLUDE (dataset, chunkindex, pos, file_id, entry, recorded_at, lumisec,
                              evtnum, npholoose, photon_pt, theory_weights))::DOUBLE
    FROM collisions JOIN ({ASSIGN_CHUNKS_SQL}) USING (dataset, file_id, entry))
SELECT dataset, chunkindex, column_name, count(*)::INT AS size,
       (count(*) - count(x))::INT AS n_null, any_value(x) FILTER (pos = 0) AS first_value,
       coalesce(sum(abs(x) * (pos + 1)) FILTER (isfinite(x)), 0) AS checksum
FROM numbered
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (dataset, chunkindex, pos))))
GROUP BY ALL
"""

EXPORT_LONG_STORE_SQL = """
WITH datasets AS (SELECT dataset, count(*) AS n FROM collisions GROUP BY ALL),
numeric AS (
    SELECT column_name,
           MAP {'FLOAT': 'float32', 'INTEGER': 'int32', 'BIGINT': 'int64'}[data_type] AS dtypes
    FROM information_schema.columns
    WHERE table_name = 'collisions' AND column_name NOT IN ('file_id', 'entry'))
SELECT dataset, column_name, (n + 4095) // 4096 AS n_records, n_records AS n_chunks,
       0::BIGINT AS n_chunks_missing, n AS n_values, dtypes
FROM datasets, numeric WHERE dtypes IS NOT NULL
"""

PROFILE_COLUMNS_SQL = """
WITH numbers AS (
    SELECT dataset, COLUMNS(* EXCLUDE (dataset, recorded_at, photon_pt, theory_weights))::DOUBLE
    FROM collisions),
floats AS (
    SELECT dataset, column_name, x, CASE WHEN isfinite(x) THEN x END AS usable
    FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
    WHERE column_name IN (
        SELECT column_name FROM information_schema.columns
        WHERE table_name = 'collisions' AND data_type = 'FLOAT'))
SELECT dataset, column_name, count(*) FILTER (x IS NULL) AS n_null,
       count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (isinf(x)) AS n_infinite,
       count(usable) AS n_finite, min(usable) AS min_value, max(usable) AS max_value,
       avg(usable) AS mean_value, stddev_pop(usable) AS stddev_value
FROM floats GROUP BY ALL
"""
