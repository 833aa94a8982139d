"""DuckDB reference queries for the plans in ``long_store``."""

from eventloom.plans.common_sql import (
    LATEST_RECORDS,
    aligned_positions,
    checksum,
    merged_fragments,
)

EXPAND_STRUCT_SQL = """
SELECT record_id, dataset, chunkindex, column_name, data.size, data.dtype FROM column_records
"""

FILTER_BY_COLUMN_NAME_SQL = """
SELECT record_id, dataset, chunkindex, column_name, data.size, data.dtype,
       len(data.ints)::INT AS n_ints, len(data.floats)::INT AS n_floats
FROM column_records WHERE column_name IN ('pfmet', 'npholoose', 'triggerbits', 'no_such_column')
"""

PIVOT_COLUMNS_SQL = f"""
WITH {LATEST_RECORDS},
typed AS (
    SELECT *, coalesce(
        data.ints, [CASE WHEN x = floor(x) THEN try_cast(x AS BIGINT) END FOR x IN v]) AS whole
    FROM winners),
chunks AS (
    SELECT dataset, chunkindex,
           any_value(v) FILTER (column_name = 'ak8puppijet0_pt') AS pt,
           any_value(v) FILTER (column_name = 'pfmet') AS met,
           any_value(whole) FILTER (column_name = 'npholoose') AS photons,
           any_value(whole) FILTER (column_name = 'triggerbits') AS bits
    FROM typed GROUP BY ALL)
SELECT dataset, chunkindex, (i - 1)::INT AS pos, pt[i] AS ak8puppijet0_pt, met[i] AS pfmet,
       try_cast(photons[i] AS INT) AS npholoose, bits[i] AS triggerbits
FROM chunks, {aligned_positions("pt", "met", "photons", "bits")}
"""

JOIN_LAYOUTS_SQL = f"""
WITH {LATEST_RECORDS}, {merged_fragments(stored="derived")},
base AS (
    SELECT dataset, chunkindex, any_value(v) FILTER (column_name = 'pfmet') AS met,
           any_value(v) FILTER (column_name = 'scale1fb') AS weight
    FROM winners GROUP BY ALL),
chunks AS (SELECT * FROM base FULL JOIN merged USING (dataset, chunkindex))
SELECT dataset, chunkindex, (i - 1)::INT AS pos, met[i] AS pfmet, weight[i] AS scale1fb,
       stored[i] AS derived
FROM chunks, {aligned_positions("met", "weight", "stored")}
"""

CHECK_CHUNK_SIZES_SQL = f"""
WITH {LATEST_RECORDS}
SELECT dataset, chunkindex, count(*)::INT AS n_columns, min(len(v))::INT AS min_length,
       max(len(v))::INT AS max_length,
       first(column_name ORDER BY len(v), column_name) AS shortest_column,
       count(*) FILTER (data.size <> len(v))::INT AS n_misdeclared
FROM winners GROUP BY ALL HAVING min_length < max_length OR n_misdeclared > 0
"""

STORE_INVENTORY_SQL = f"""
WITH {LATEST_RECORDS},
written AS (SELECT dataset, column_name, count(*) AS n_records FROM column_records GROUP BY ALL),
datasets AS (SELECT dataset, count(DISTINCT chunkindex) AS chunks FROM winners GROUP BY ALL)
SELECT dataset, column_name, n_records, count(*) AS n_chunks,
       any_value(chunks) - count(*) AS n_chunks_missing, sum(len(v))::BIGINT AS n_values,
       array_to_string(list_sort(list(DISTINCT data.dtype)), ',') AS dtypes
FROM winners JOIN written USING (dataset, column_name) JOIN datasets USING (dataset)
GROUP BY dataset, column_name, n_records
"""

DIFF_COLUMN_VERSIONS_SQL = """
WITH versions AS (
    SELECT *, coalesce(data.floats, data.ints::DOUBLE[]) AS v,
           row_number() OVER (PARTITION BY dataset, chunkindex, column_name ORDER BY record_id DESC)
               AS age
    FROM column_records),
pairs AS (
    SELECT dataset, chunkindex, column_name, a.record_id AS new_record_id,
           b.record_id AS old_record_id, (len(a.v) - len(b.v))::INT AS length_change,
           [i - 1 FOR i IN generate_series(1, least(len(a.v), len(b.v)))
            IF coalesce(a.data.ints[i] <> b.data.ints[i], a.v[i] <> b.v[i])] AS changed,
           [abs(x - b.v[i]) FOR x, i IN a.v IF isfinite(x) AND isfinite(b.v[i])] AS changes
    FROM versions a JOIN versions b USING (dataset, chunkindex, column_name)
    WHERE a.age = 1 AND b.age = 2)
SELECT * EXCLUDE (changed, changes), len(changed)::INT AS n_changed,
       changed[1]::INT AS first_changed_pos, list_max(changes) AS max_change
FROM pairs
"""

FIND_CHUNK_GAPS_SQL = """
WITH present AS (
    SELECT 'long' AS layout, dataset, chunkindex FROM column_records
    UNION SELECT 'fragment', dataset, chunkindex FROM chunk_fragments)
SELECT layout, dataset,
       lag(chunkindex, 1, -1) OVER (PARTITION BY layout, dataset ORDER BY chunkindex) + 1
           AS first_missing,
       chunkindex - 1 AS last_missing, chunkindex - first_missing AS n_missing
FROM present WHERE chunkindex >= 0 QUALIFY n_missing > 0
"""

SKIM_COLUMN_STORE_SQL = f"""
WITH {LATEST_RECORDS},
sound AS (
    SELECT dataset, chunkindex, any_value(v) FILTER (column_name = 'ak8puppijet0_pt') AS pt
    FROM winners GROUP BY ALL HAVING min(len(v)) = max(len(v))),
skimmed AS (
    SELECT *, [x FOR x, i IN v IF isfinite(pt[i]) AND pt[i] >= 600] AS kept
    FROM winners JOIN sound USING (dataset, chunkindex))
SELECT dataset, chunkindex, column_name, len(kept)::INT AS size, data.dtype,
       {checksum("kept")} AS checksum
FROM skimmed WHERE len(kept) > 0
"""

RECHUNK_STORE_SQL = f"""
WITH {LATEST_RECORDS},
sound AS (
    SELECT dataset, chunkindex, column_name, v FROM winners
    WINDOW chunk AS (PARTITION BY dataset, chunkindex)
    QUALIFY min(len(v)) OVER chunk = max(len(v)) OVER chunk),
elements AS (
    SELECT dataset, chunkindex, column_name, unnest(v) AS x, generate_subscripts(v, 1) AS i
    FROM sound),
events AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY chunkindex, i) - 1 AS k
    FROM (SELECT DISTINCT dataset, chunkindex, i FROM elements))
SELECT dataset, k // 128 AS chunkindex, column_name, count(*)::INT AS size,
       (count(*) - count(x))::INT AS n_null,
       coalesce(sum(abs(x) * (k % 128 + 1)) FILTER (isfinite(x)), 0) AS checksum
FROM events JOIN (SELECT DISTINCT dataset, column_name FROM sound) USING (dataset)
LEFT JOIN elements USING (dataset, chunkindex, column_name, i)
GROUP BY 1, 2, 3
"""
