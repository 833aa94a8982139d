"""DuckDB CTEs and SQL expressions shared by the reference queries."""

WEIGHT = "CASE WHEN isfinite(scale1fb) THEN scale1fb::DOUBLE ELSE 1 END"
SUMS = "count(*) AS n, sum(w) AS sumw, sum(w * w) AS sumw2"

# Events joined to the catalog, with their weight and short aliases for the main quantities.
EVENTS = f"""events AS (
    SELECT c.*, d.kind, coalesce(d.process, 'unknown') AS process, d.xsec_pb, {WEIGHT} AS w,
           ak8puppijet0_pt::DOUBLE AS pt, ak8puppijet0_msd::DOUBLE AS mass,
           ak8puppijet0_deepdoubleb::DOUBLE AS tag, ak8puppijet0_n2sdb1::DOUBLE AS n2,
           pfmet::DOUBLE AS met
    FROM collisions c LEFT JOIN dataset_catalog d USING (dataset))"""

# The latest long-format record per chunk and column, with its vector cast to doubles.
LATEST_RECORDS = """winners AS (
    SELECT *, coalesce(data.floats, data.ints::DOUBLE[]) AS v FROM column_records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY dataset, chunkindex, column_name))"""

# The latest successful attempt per chunk.
LATEST_OK_RESULTS = """counting AS (
    SELECT * FROM partial_results WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY dataset, chunkindex ORDER BY result_id DESC) = 1),
cells AS (SELECT dataset, chunkindex, unnest(payload.cells, recursive := true) FROM counting)"""

# Manifest file lists, each sample set's ordered files, and their events with per-dataset ordinals.
SAMPLES = """bodies AS (
    SELECT manifest_id,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
               ::JSON::MAP(VARCHAR, MAP(VARCHAR, VARCHAR[])) AS sets
    FROM manifests),
lists AS (
    SELECT manifest_id, s.key AS sample_set, d.key AS dataset, d.value AS paths
    FROM bodies, unnest(map_entries(sets)) AS a(s), unnest(map_entries(s.value)) AS b(d)),
mentions AS (
    SELECT manifest_id, sample_set, dataset, unnest(paths) AS path,
           generate_subscripts(paths, 1) AS place
    FROM lists),
files AS (
    SELECT sample_set, dataset, file_id,
           row_number() OVER (PARTITION BY sample_set, dataset ORDER BY min([manifest_id, place]))
               - 1 AS file_pos
    FROM mentions JOIN source_files USING (path) GROUP BY sample_set, dataset, file_id),
samples AS (
    SELECT f.sample_set, f.dataset, f.file_pos, c.* EXCLUDE (dataset),
           row_number() OVER (PARTITION BY sample_set, f.dataset ORDER BY file_pos, entry)
               - 1 AS ordinal
    FROM files f JOIN collisions c USING (file_id))"""


def bin_index(value: str, low: float, width: float, bins: int = 20) -> str:
    """Build SQL for a bin index: the number of edges <= ``value``, or ``bins + 2`` if null/NaN."""
    edges = [float(low + step * width) for step in range(bins + 1)]
    return f"""(CASE WHEN {value} IS NULL OR isnan({value}) THEN {bins + 2}
        ELSE len([edge FOR edge IN {edges}::DOUBLE[] IF edge <= {value}]) END)::INT"""


def clamped_floor(value: str, max_value: int) -> str:
    """Build SQL that floors ``value`` and clamps it to ``[0, max_value]``."""
    return f"least(greatest(floor({value}), 0), {max_value})::INT"


def checksum(vector: str) -> str:
    """Build SQL for the position-weighted sum of a vector's finite absolute values."""
    terms = f"[abs(x) * i FOR x, i IN ({vector})::DOUBLE[] IF isfinite(x)]"
    return f"coalesce(list_sum({terms}), 0)"


def long_chunks(**vectors: str) -> str:
    """Build the ``chunks`` CTE of aliased vectors, excluding chunks with mismatched lengths."""
    pivot_exprs = (
        f"any_value(v) FILTER (column_name = '{name}') AS {alias}"
        for alias, name in vectors.items()
    )
    return f"""{LATEST_RECORDS}, chunks AS (
    SELECT dataset, chunkindex, max(len(v)) AS length, {", ".join(pivot_exprs)}
    FROM winners WHERE column_name IN {list(vectors.values())}
    GROUP BY dataset, chunkindex HAVING min(len(v)) = max(len(v)))"""


def merged_fragments(where: str = "true", **vectors: str) -> str:
    """Build the ``merged`` CTE of each chunk's latest vectors by alias, with ``<alias>_id``."""
    agg_exprs = (
        f"""arg_max("columns".{name}.data, fragment_id) AS {alias},
            max(fragment_id) FILTER ("columns".{name} IS NOT NULL) AS {alias}_id"""
        for alias, name in vectors.items()
    )
    return f"""merged AS (
    SELECT dataset, chunkindex, {", ".join(agg_exprs)}
    FROM chunk_fragments WHERE {where} GROUP BY dataset, chunkindex)"""


def aligned_positions(*vectors: str) -> str:
    """Build SQL for a table of 1-based positions ``i``, empty if non-null vector lengths differ."""
    lengths = ", ".join(f"len({vector})" for vector in vectors)
    common_length = f"CASE WHEN least({lengths}) = greatest({lengths}) THEN least({lengths}) ELSE 0 END"
    return f"unnest(generate_series(1, {common_length})) AS positions(i)"
