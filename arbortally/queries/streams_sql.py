"""DuckDB SQL equivalents of the final results of `queries.streams`."""

from arbortally.queries.inputs_sql import (
    CORRECTED_CTE,
    CSV_LINES_CTE,
    NAMED_TREATMENTS_CTE,
)

STREAM_FILE_COUNTS = f"""
WITH {CSV_LINES_CTE}
SELECT campaign, nullif(fields[7], '') AS nom_parc, count(*) AS n_trees
FROM positional_records GROUP BY ALL"""

STREAM_TOP_PARKS = f"""
WITH {NAMED_TREATMENTS_CTE}
SELECT campaign,
    (row_number() OVER (PARTITION BY campaign ORDER BY count(*) DESC, nom_parc))::INT AS place,
    nom_parc, count(*) AS n_trees
FROM named GROUP BY campaign, nom_parc QUALIFY place <= 10"""

STREAM_NEW_PARKS = f"""
WITH {NAMED_TREATMENTS_CTE}
SELECT nom_parc, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM named GROUP BY nom_parc"""

STREAM_COMMON_PARKS = f"""
WITH {NAMED_TREATMENTS_CTE}
SELECT nom_parc FROM named WHERE campaign = 2015
INTERSECT
SELECT nom_parc FROM named WHERE campaign = 2016"""

STREAM_DAILY_COUNTS = """
WITH dated AS (
    SELECT *, (treated_at AT TIME ZONE 'UTC')::DATE AS treated_on,
        received_at > treated_at + INTERVAL 168 HOUR AS is_late
    FROM treatments WHERE treated_at IS NOT NULL
)
SELECT treated_on, borough, count(*) FILTER (NOT is_late) AS n_trees,
    count(*) FILTER (NOT is_late AND nom_parc <> '') AS n_park_trees,
    count(*) FILTER (is_late) AS n_late
FROM dated GROUP BY treated_on, borough"""

STREAM_DISTINCT_TREES = f"""
WITH {NAMED_TREATMENTS_CTE}
SELECT campaign, nom_parc, count(DISTINCT tree_id) AS n_distinct_trees,
    count(*) FILTER (tree_id IS NULL) AS n_untagged
FROM named GROUP BY campaign, nom_parc"""

STREAM_CORRECTED_COUNTS = f"""
WITH {CORRECTED_CTE}
SELECT campaign, nom_parc, count(*) AS n_trees FROM corrected WHERE nom_parc <> '' GROUP BY ALL"""
