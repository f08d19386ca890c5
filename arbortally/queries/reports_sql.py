"""DuckDB SQL equivalents of `queries.reports`."""

from arbortally.queries.inputs_sql import NAMED_TREATMENTS_CTE

_RANKED_PARKS_CTE = f"""{NAMED_TREATMENTS_CTE},
campaigns AS (SELECT DISTINCT campaign FROM treatments),
placed AS (
    SELECT campaign, nom_parc, nom_parc || ',' || count(*) AS line,
        row_number() OVER (PARTITION BY campaign ORDER BY nom_parc) AS by_name,
        row_number() OVER (PARTITION BY campaign ORDER BY count(*) DESC, nom_parc) AS by_count
    FROM named GROUP BY campaign, nom_parc
)"""

TEXT_REPORT = f"""
WITH {_RANKED_PARKS_CTE}
SELECT campaign, coalesce(string_agg(line || chr(10), '' ORDER BY by_count), '') AS report_text
FROM campaigns LEFT JOIN (FROM placed WHERE by_count <= 10) USING (campaign) GROUP BY campaign"""

TEXT_REPORT_FILES = f"""
WITH {NAMED_TREATMENTS_CTE},
counts AS (SELECT campaign, borough, nom_parc, count(*) AS n FROM named GROUP BY ALL),
report AS (
    SELECT string_split(string_agg(
        concat(campaign, ',', borough, ',', nom_parc, ',', n), chr(10)
        ORDER BY campaign, borough NULLS FIRST, nom_parc), chr(10)) AS lines
    FROM counts
)
SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM report"""

CAMPAIGN_REPORT_BATCH = f"""
WITH {_RANKED_PARKS_CTE},
entries AS (
    SELECT campaign, 'tree_count' AS report, 1 AS place, count(*)::VARCHAR AS entry
    FROM treatments GROUP BY campaign
    UNION ALL
    SELECT campaign, 'park_tree_count', 1, count(nullif(nom_parc, ''))::VARCHAR
    FROM treatments GROUP BY campaign
    UNION ALL SELECT campaign, 'distinct_parks', by_name, nom_parc FROM placed
    UNION ALL SELECT campaign, 'trees_per_park', by_name, line FROM placed
    UNION ALL SELECT campaign, 'top_parks', by_count, line FROM placed WHERE by_count <= 10
    UNION ALL
    SELECT p.campaign, 'common_parks', p.by_name, p.nom_parc
    FROM placed p JOIN placed q ON p.nom_parc = q.nom_parc AND p.campaign = q.campaign + 1
),
reports AS (
    SELECT campaign, unnest(['tree_count', 'park_tree_count', 'distinct_parks', 'trees_per_park',
        'top_parks', 'common_parks']) AS report
    FROM campaigns
)
SELECT campaign, report, count(entry) AS n_entries,
    coalesce(sum(strlen(entry) + 1), 0)::BIGINT AS n_bytes,
    arg_min(entry, place) AS first_entry, arg_max(entry, place) AS last_entry
FROM reports LEFT JOIN entries USING (campaign, report) GROUP BY campaign, report"""

_COUNT_LINE_PATTERN = "(?s)^(.+),([0-9]{1,18})$"

_READ_BACK_CTE = f"""
read_back AS (
    SELECT *,
        nullif(CASE WHEN report = 'parks' THEN line
            WHEN report IN ('counts', 'top') THEN regexp_extract(line, '{_COUNT_LINE_PATTERN}', 1)
        END, '') AS nom_parc,
        CASE WHEN report IN ('counts', 'top')
            THEN try_cast(regexp_extract(line, '{_COUNT_LINE_PATTERN}', 2) AS BIGINT)
        END AS n_trees
    FROM archived_reports
)"""

REPORT_READ_BACK = f"""
WITH {_READ_BACK_CTE}
SELECT edition_id, report, line_no, campaign, nom_parc, n_trees, nom_parc IS NOT NULL AS readable
FROM read_back"""

REPORT_CONSISTENCY = f"""
WITH {_READ_BACK_CTE},
marked AS (SELECT *, report = 'counts' AND nom_parc IS NOT NULL AS is_count FROM read_back),
lists AS (
    SELECT edition_id,
        count(*) FILTER (report = 'counts' AND NOT is_count) AS n_unreadable,
        coalesce(list(line ORDER BY line_no) FILTER (report = 'parks'), []) AS parks,
        coalesce(list(line ORDER BY line_no) FILTER (report = 'top'), []) AS top,
        coalesce(list(nom_parc ORDER BY line_no) FILTER (is_count), []) AS counted,
        coalesce(list(line ORDER BY n_trees DESC, nom_parc, line_no) FILTER (is_count), []) AS most
    FROM marked GROUP BY edition_id
)
SELECT edition_id, n_unreadable, parks = list_sort(list_distinct(parks)) AS parks_sorted,
    parks = counted AS names_agree, top = most[1:10] AS top_agrees
FROM lists"""

PARK_HISTORY = f"""
WITH {NAMED_TREATMENTS_CTE}, {_READ_BACK_CTE},
first_lines AS (
    FROM read_back WHERE report = 'counts' AND nom_parc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition_id, campaign, nom_parc ORDER BY line_no) = 1
),
counts AS (
    SELECT nom_parc, campaign, count(*) AS n_trees, 'records' AS source FROM named GROUP BY ALL
    UNION ALL
    SELECT nom_parc, campaign, sum(n_trees)::BIGINT, 'archive' FROM first_lines GROUP BY ALL
)
FROM counts QUALIFY row_number() OVER (PARTITION BY nom_parc, campaign ORDER BY source DESC) = 1"""
