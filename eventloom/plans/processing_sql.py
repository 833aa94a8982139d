"""DuckDB reference queries for the plans in ``processing``."""

from eventloom.plans.common_sql import (
    LATEST_OK_RESULTS,
    EVENTS,
    SUMS,
    bin_index,
    checksum,
    long_chunks,
    merged_fragments,
)
from eventloom.schema import ANALYSIS_COLUMNS

ANALYSE_COLUMN_STORE_SQL = f"""
WITH {long_chunks(**{name: name for name in ANALYSIS_COLUMNS})},
events AS (
    SELECT dataset, unnest(ak8puppijet0_pt) AS pt, unnest(ak8puppijet0_msd) AS mass,
           unnest(scale1fb) AS stored, unnest(npu) AS x
    FROM chunks WHERE ak8puppijet0_pt IS NOT NULL AND ak8puppijet0_msd IS NOT NULL),
weighted AS (
    SELECT dataset, mass, if(isfinite(stored), stored * coalesce((
        SELECT arg_max(factor, correction_id) FROM corrections
        WHERE correction = 'pileup' AND isfinite(x)
          AND coalesce(x_low <= x, true) AND coalesce(x < x_high, true)), 1), 1) AS w
    FROM events WHERE isfinite(pt) AND pt >= 450)
SELECT dataset, {bin_index("mass", 40, 10)} AS bin, {SUMS} FROM weighted GROUP BY ALL
"""

RESUME_ANALYSIS_SQL = f"""
WITH {long_chunks(mets="pfmet", weights="scale1fb")},
stored AS (
    SELECT dataset, unnest(mets) AS met, unnest(weights) AS x FROM chunks WHERE mets IS NOT NULL),
events AS (SELECT dataset, met, if(isfinite(x), x, 1) AS w FROM stored)
SELECT dataset, {bin_index("met", 0, 10)} AS bin, {SUMS} FROM events GROUP BY ALL
"""

PROCESS_CHUNKS_SQL = f"""
WITH {long_chunks(pt="ak8puppijet0_pt", weights="scale1fb")},
selected AS (
    SELECT *, [x FOR x IN pt IF isfinite(x) AND x >= 450] AS hard,
           [if(isfinite(weights[i]), weights[i], 1) FOR x, i IN pt IF isfinite(x) AND x >= 450] AS w
    FROM chunks WHERE pt IS NOT NULL)
SELECT dataset, chunkindex, length::INT AS n_events, len(hard)::INT AS n_selected,
       coalesce(list_sum(w), 0) AS sumw, list_median(hard) AS median_pt,
       (list_position(pt, list_max(hard)) - 1)::INT AS hardest_pos
FROM selected
"""

RUN_PROCESSOR_SQL = f"""
WITH {EVENTS} SELECT dataset, {bin_index("met", 0, 10)} AS bin, {SUMS} FROM events GROUP BY ALL
"""

MAP_CHUNKS_SQL = f"""
WITH {merged_fragments(pt="ak8puppijet0_pt")},
events AS (
    SELECT dataset, chunkindex, generate_subscripts(pt, 1) AS i, unnest(pt)::DOUBLE AS x
    FROM merged)
SELECT dataset, chunkindex, (i - 1)::INT AS pos, if(isfinite(x) AND x > 0, ln(x), -999) AS log_pt,
       if(isfinite(x),
          rank() OVER (PARTITION BY dataset, chunkindex, isfinite(x) ORDER BY x DESC),
          0)::INT AS pt_rank
FROM events
"""

APPEND_MAPPED_COLUMNS_SQL = f"""
WITH {merged_fragments(pt="ak8puppijet0_pt")},
events AS (SELECT dataset, chunkindex, generate_subscripts(pt, 1) AS i, unnest(pt) AS x FROM merged)
SELECT dataset, chunkindex, (i - 1)::INT AS pos, x AS ak8puppijet0_pt,
       if(x > 0, ln(x::DOUBLE), -999) AS log_pt
FROM events WHERE isfinite(x) QUALIFY x = max(x) OVER (PARTITION BY dataset, chunkindex)
"""

RUN_PROCESSORS_TOGETHER_SQL = f"""
WITH {EVENTS},
jets AS (
    SELECT dataset, w,
           unnest([ak4puppijet0_pt, ak4puppijet1_pt, ak4puppijet2_pt, ak4puppijet3_pt]) AS x
    FROM events),
fills AS (
    SELECT 'photons' AS result_name, dataset, least(npholoose, 4) AS bin, w
    FROM events WHERE npholoose IS NOT NULL
    UNION ALL
    SELECT 'muon_pt', dataset, least(floor(vmuoloose0_pt::DOUBLE / 25), 20)::INT, w
    FROM events WHERE isfinite(vmuoloose0_pt) AND vmuoloose0_pt >= 0
    UNION ALL
    SELECT 'narrow_jets', dataset, least(floor(x::DOUBLE / 50), 20)::INT, w
    FROM jets WHERE isfinite(x) AND x > 30)
SELECT result_name, dataset, bin, {SUMS} FROM fills GROUP BY ALL
"""

MERGE_PARTIALS_SQL = f"""
WITH {LATEST_OK_RESULTS}
SELECT hist, xbin, ybin, count(DISTINCT (dataset, chunkindex)) AS n_chunks, sum(sumw) AS sumw,
       sum(sumw2) AS sumw2
FROM cells GROUP BY ALL
"""

MERGE_ACCUMULATORS_SQL = f"""
WITH {LATEST_OK_RESULTS}
SELECT dataset, 'cutflow' AS accumulator, counter.cut AS item, sum(counter.n)::BIGINT AS total
FROM counting, unnest(payload.cutflow) AS counters(counter) GROUP BY ALL
UNION ALL
SELECT dataset, 'runs', run::VARCHAR, count(DISTINCT chunkindex)
FROM counting, unnest(payload.runs) AS runs(run) GROUP BY ALL
"""

REGROUP_HISTOGRAMS_SQL = f"""
WITH {LATEST_OK_RESULTS},
coarse AS (
    SELECT coalesce(process, 'unknown') AS process, ((xbin + 3) // 4)::INT AS bin,
           sum(sumw) AS sumw, sum(sumw2) AS sumw2
    FROM cells LEFT JOIN dataset_catalog USING (dataset)
    WHERE hist = 'mass_pt' AND ybin BETWEEN 2 AND 7 AND xbin BETWEEN 0 AND 21 GROUP BY 1, 2)
SELECT *, sum(sumw) OVER (PARTITION BY process ORDER BY bin DESC) AS sumw_from_here FROM coarse
"""

_LEAVES = {
    "cutflow_cut": "[length(e.cut) FOR e IN payload.cutflow]",
    "cutflow_n": "[e.n FOR e IN payload.cutflow]",
    "cells_hist": "[length(e.hist) FOR e IN payload.cells]",
    "cells_xbin": "[e.xbin FOR e IN payload.cells]",
    "cells_ybin": "[e.ybin FOR e IN payload.cells]",
    "cells_sumw": "[e.sumw FOR e IN payload.cells]",
    "cells_sumw2": "[e.sumw2 FOR e IN payload.cells]",
    "runs": "payload.runs",
}

FLATTEN_NESTED_SQL = " UNION ALL ".join(f"""
    SELECT result_id, 'payload_{leaf}' AS leaf, {position} AS leaf_pos, count(*) AS n_rows,
           any_value(len({values_expr}))::INT AS n_values, any_value({checksum(values_expr)}) AS checksum
    FROM partial_results GROUP BY result_id
    """ for position, (leaf, values_expr) in enumerate(_LEAVES.items(), start=5))

ANALYSE_NAMED_RESULTS_SQL = f"""
WITH {long_chunks(pts="ak8puppijet0_pt", mets="pfmet", runs="runnum", weights="scale1fb")},
stored AS (
    SELECT dataset, unnest(pts) AS pt, unnest(mets) AS met, unnest(weights) AS x,
           unnest(data.ints) AS int_run, unnest(data.floats) AS float_run
    FROM chunks JOIN winners USING (dataset, chunkindex)
    WHERE column_name = 'runnum' AND pts IS NOT NULL AND mets IS NOT NULL),
events AS (
    SELECT dataset, pt, if(isfinite(x), x, 1) AS w,
           coalesce(int_run, try_cast(if(float_run = floor(float_run), float_run, NULL) AS BIGINT))
               AS run,
           if(isfinite(pt) AND pt >= 450, if(isfinite(met) AND met < 140, 2, 1), 0) AS reached
    FROM stored),
selected AS (FROM events WHERE reached = 2)
SELECT 'cutflow' AS result_name, dataset, step AS item, count(*) AS n, sum(w) AS value
FROM events, range(3) AS steps(step) WHERE step <= reached GROUP BY ALL
UNION ALL
SELECT 'momentum', dataset, least(floor(pt / 50), 24)::BIGINT, count(*), sum(w)
FROM selected GROUP BY ALL
UNION ALL
SELECT DISTINCT 'runs', dataset, run, NULL, NULL FROM selected WHERE run IS NOT NULL
UNION ALL
SELECT 'hardest', dataset, row_number() OVER (PARTITION BY dataset ORDER BY pt DESC) AS place,
       NULL, pt
FROM selected QUALIFY place <= 5
"""
