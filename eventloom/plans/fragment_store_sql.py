"""DuckDB reference queries for the plans in ``fragment_store``."""

from eventloom.plans.common_sql import aligned_positions, checksum, merged_fragments

_INPUTS = {"angle": "ak4puppijet1_dphi08", "photons": "npholoose"}
_ALL_VECTORS = {
    **_INPUTS,
    "pt": "ak8puppijet0_pt",
    "bits": "triggerbits",
    "good": "passjson",
    "stored": "derived",
}

# Input vectors and stored derived vector per chunk. ``fresh`` is the element-wise sum of the
# inputs, or null unless their lengths match.
_DERIVED_CTES = f"""{merged_fragments(**_INPUTS, stored="derived")},
chunks AS (
    SELECT *, CASE WHEN len(angle) = len(photons)
                   THEN [x::DOUBLE + photons[i] FOR x, i IN angle] END AS fresh
    FROM merged)"""

_UNPIVOTED_VECTORS = " UNION ALL ".join(
    f"""SELECT fragment_id, dataset, chunkindex, '{name}' AS column_name, "columns".{name}.dtype,
            "columns".{name}.data::DOUBLE[] AS v,
            try_cast("columns".{name}.data AS BIGINT[]) AS ints
        FROM chunk_fragments WHERE "columns".{name} IS NOT NULL"""
    for name in _ALL_VECTORS.values()
)

# All vector versions across fragments, and the latest version per chunk and column.
_VECTOR_VERSION_CTES = f"""held AS ({_UNPIVOTED_VECTORS}),
newest AS (
    SELECT *, count(*) OVER versions AS holders FROM held
    WINDOW versions AS (PARTITION BY dataset, chunkindex, column_name)
    QUALIFY fragment_id = max(fragment_id) OVER versions)"""

DERIVE_AND_APPEND_SQL = f"""
WITH {_DERIVED_CTES}
SELECT dataset, chunkindex, len(fresh)::INT AS size, 'float64' AS dtype,
       len([x FOR x IN fresh IF isfinite(x)])::INT AS n_finite, {checksum("fresh")} AS checksum
FROM chunks WHERE fresh IS NOT NULL
"""

DERIVE_AND_VIEW_SQL = f"""
WITH {_DERIVED_CTES}, viewed AS (SELECT *, coalesce(fresh, stored) AS current FROM chunks)
SELECT dataset, chunkindex, (i - 1)::INT AS pos, angle[i] AS ak4puppijet1_dphi08,
       photons[i] AS npholoose, current[i]::FLOAT AS derived
FROM viewed, {aligned_positions("angle", "photons", "current")}
"""

REFRESH_STALE_DERIVED_SQL = f"""
WITH {_DERIVED_CTES},
decided AS (
    SELECT dataset, chunkindex,
           CASE WHEN fresh IS NULL THEN 'blocked' WHEN stored IS NULL THEN 'created'
                WHEN stored_id < greatest(angle_id, photons_id) THEN 'refreshed'
                ELSE 'kept' END AS action,
           if(action IN ('created', 'refreshed'), fresh, stored) AS current
    FROM chunks)
SELECT dataset, chunkindex, action, len(current)::INT AS n_values,
       CASE WHEN current IS NOT NULL THEN {checksum("current")} END AS checksum
FROM decided
"""

PREVIEW_EVENTS_SQL = f"""
WITH {merged_fragments(**_INPUTS, stored="derived")}
SELECT dataset, chunkindex, (i - 1)::INT AS pos, angle[i] AS ak4puppijet1_dphi08,
       photons[i] AS npholoose, stored[i] AS derived
FROM merged, {aligned_positions("angle", "photons", "stored")}
ORDER BY dataset, chunkindex, pos LIMIT 10
"""

READ_STORE_AS_OF_SQL = f"""
WITH {merged_fragments("written_at < DATE '2024-05-01'", pt="ak8puppijet0_pt", stored="derived")}
SELECT dataset, chunkindex, (i - 1)::INT AS pos, pt[i] AS ak8puppijet0_pt, stored[i] AS derived,
       pt_id AS pt_fragment_id, stored_id AS derived_fragment_id
FROM merged, {aligned_positions("pt", "stored")}
"""

EXPAND_CHUNKS_SQL = f"""
WITH {merged_fragments(**_ALL_VECTORS)}
SELECT dataset, chunkindex, (i - 1)::INT AS pos,
       {", ".join(f"{alias}[i] AS {name}" for alias, name in _ALL_VECTORS.items())}
FROM merged, {aligned_positions(*_ALL_VECTORS)}
"""

MERGE_FRAGMENTS_SQL = f"""
WITH {_VECTOR_VERSION_CTES}
SELECT dataset, chunkindex, column_name, fragment_id, len(v)::INT AS size, dtype,
       {checksum("v")} AS checksum
FROM newest
"""

FILTER_HAS_ANY_COLUMN_SQL = f"""
WITH {_VECTOR_VERSION_CTES}
SELECT fragment_id, dataset, chunkindex, string_agg(column_name, ',' ORDER BY column_name) AS held,
       sum(len(v))::BIGINT AS n_values
FROM held GROUP BY ALL
HAVING bool_or(column_name IN ('npholoose', 'ak4puppijet1_dphi08', 'no_such_column'))
"""

UNPIVOT_COLUMNS_SQL = f"""
WITH {_VECTOR_VERSION_CTES},
typed AS (SELECT *, column_name IN ('npholoose', 'triggerbits', 'passjson') AS whole FROM newest)
SELECT dataset, chunkindex, column_name, (i - 1)::INT AS pos, dtype,
       CASE WHEN whole THEN ints[i] END AS int_value,
       CASE WHEN NOT whole THEN v[i] END AS float_value
FROM typed, {aligned_positions("v")}
"""

COMPACT_FRAGMENTS_SQL = f"""
WITH {_VECTOR_VERSION_CTES}
SELECT dataset, chunkindex, column_name, fragment_id AS source_fragment_id,
       (holders - 1)::INT AS n_superseded, len(v)::INT AS n_values, {checksum("v")} AS checksum
FROM newest
"""
