"""DuckDB SQL equivalents of `queries.csv_reports`."""

from arbortally.queries.inputs_sql import CSV_LINES_CTE, field

_COUNTS_CTE = f"""{CSV_LINES_CTE},
counts AS (
    SELECT campaign, {field("Nom_parc")} AS nom_parc, count(*) AS n_trees
    FROM strict_records WHERE nom_parc IS NOT NULL GROUP BY ALL
)"""

TREE_COUNT = f"""
WITH {CSV_LINES_CTE}
SELECT count(*) AS n_trees FROM strict_records WHERE campaign = 2016"""

PARK_TREE_COUNT = f"""
WITH {CSV_LINES_CTE}
SELECT count({field("Nom_parc")}) AS n_trees FROM strict_records WHERE campaign = 2016"""

DISTINCT_PARKS = f"""
WITH {_COUNTS_CTE}
SELECT row_number() OVER (ORDER BY nom_parc) AS line_no, nom_parc
FROM counts WHERE campaign = 2016"""

TREES_PER_PARK = f"""
WITH {_COUNTS_CTE}
SELECT row_number() OVER (ORDER BY nom_parc) AS line_no, nom_parc, n_trees,
    nom_parc || ',' || n_trees AS line
FROM counts WHERE campaign = 2016"""

TOP_PARKS = f"""
WITH {_COUNTS_CTE}
SELECT row_number() OVER (ORDER BY n_trees DESC, nom_parc) AS line_no, nom_parc, n_trees,
    nom_parc || ',' || n_trees AS line
FROM counts WHERE campaign = 2016 QUALIFY line_no <= 10"""

COMMON_PARKS = f"""
WITH {_COUNTS_CTE}
SELECT row_number() OVER (ORDER BY nom_parc) AS line_no, nom_parc
FROM counts GROUP BY nom_parc HAVING count(*) = 2"""

POSITIONAL_REPORTS = f"""
WITH {CSV_LINES_CTE},
trees AS (SELECT campaign, nullif(fields[7], '') AS park FROM positional_records),
counts AS (
    SELECT park, count(*) AS n FROM trees WHERE campaign = 2016 AND park IS NOT NULL GROUP BY park
)
SELECT 'tree_count' AS report, 1::BIGINT AS line_no, count(*)::VARCHAR AS line
FROM trees WHERE campaign = 2016
UNION ALL
SELECT 'park_tree_count', 1, count(park)::VARCHAR FROM trees WHERE campaign = 2016
UNION ALL
SELECT 'distinct_parks', row_number() OVER (ORDER BY park), park FROM counts
UNION ALL
SELECT 'trees_per_park', row_number() OVER (ORDER BY park), park || ',' || n FROM counts
UNION ALL
SELECT 'top_parks', row_number() OVER (ORDER BY n DESC, park) AS place, park || ',' || n
FROM counts QUALIFY place <= 10
UNION ALL
SELECT 'common_parks', row_number() OVER (ORDER BY park), park
FROM counts WHERE park IN (SELECT park FROM trees WHERE campaign = 2015)"""
