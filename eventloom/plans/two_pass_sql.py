"""DuckDB SQL equivalent of the plan in ``two_pass``."""

from eventloom.plans.common_sql import SUMS, long_chunks
from eventloom.schema import JET_MASS, JET_N2, JET_PT, PILEUP

CALIBRATE_AND_ANALYSE_SQL = f"""
WITH {long_chunks(npus=PILEUP, pts=JET_PT, masses=JET_MASS, n2s=JET_N2)},
stored AS (
    SELECT dataset, unnest(npus) AS npu, unnest(pts) AS pt, unnest(masses) AS mass,
           unnest(n2s) AS n2
    FROM chunks),
events AS (
    SELECT dataset, kind, process, floor(npu / 2) AS crowd, floor(pt / 50) AS step, mass, n2
    FROM stored LEFT JOIN dataset_catalog USING (dataset)
    WHERE isfinite(npu) AND isfinite(n2) AND pt >= 450 AND pt < 1200 AND mass >= 40 AND mass < 240),
thresholds AS (
    SELECT step, min(n2) AS threshold
    FROM (FROM events WHERE process = 'multijet'
          QUALIFY cume_dist() OVER (PARTITION BY step ORDER BY n2) >= 0.25)
    GROUP BY step),
shares AS (
    SELECT *, count(*) FILTER (kind = 'data') OVER (PARTITION BY crowd)
                  / greatest(count(*) FILTER (kind = 'data') OVER (), 1) AS wanted,
           count(*) OVER (PARTITION BY dataset, crowd)
                  / count(*) OVER (PARTITION BY dataset) AS found
    FROM events),
weighted AS (SELECT *, if(kind = 'data', 1, wanted / found) AS w FROM shares)
SELECT dataset, coalesce(n2 <= threshold, false) AS passed, floor(mass / 10)::INT - 3 AS bin, {SUMS}
FROM weighted LEFT JOIN thresholds USING (step) GROUP BY ALL
"""
