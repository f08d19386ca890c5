"""DuckDB SQL equivalents of `queries.deliveries`."""

from collections.abc import Mapping

from arbortally.layouts import LAYOUT_2015, LAYOUT_2016
from arbortally.queries.inputs_sql import CSV_LINES_CTE, field

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "string": "(?s).*",
}


def _try_cast_sql(expr: str, type_name: str) -> str:
    matches_type = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[type_name]}')"
    return f"CASE WHEN {matches_type} THEN try_cast({expr} AS {type_name}) END"


def _text_columns(layout: Mapping[str, str]) -> str:
    return ", ".join(f"{field(header)} AS {header.lower()}" for header in layout)


def _typed_columns(layout: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_try_cast_sql(field(h), layout[h])} AS {h.lower()}" for h in layout
    )


CSV_SCAN = f"""
WITH {CSV_LINES_CTE}
SELECT file_name, {_text_columns(LAYOUT_2016)} FROM lenient_records WHERE campaign = 2016"""

CSV_DROP_MALFORMED = f"""
WITH {CSV_LINES_CTE}
SELECT file_name, {_text_columns(LAYOUT_2015)} FROM strict_records WHERE campaign = 2015"""

_POSITIONAL_COLUMNS = ", ".join(
    f"nullif(fields[{i + 1}], '') AS c{i}" for i in range(12)
)

CSV_LINE_SCAN = f"""
WITH {CSV_LINES_CTE}
SELECT file_name, {_POSITIONAL_COLUMNS} FROM positional_records WHERE campaign = 2016"""

CSV_TYPED_SCAN = f"""
WITH {CSV_LINES_CTE}
SELECT {_typed_columns(LAYOUT_2015)} FROM clean_records WHERE campaign = 2015"""

CSV_INFERRED_TYPES = f"""
WITH {CSV_LINES_CTE},
header_names AS (
    SELECT DISTINCT campaign, unnest(names) AS column_name FROM lines WHERE line_no = header_no
),
cells AS (
    SELECT campaign, column_name, nullif(fields[list_position(names, column_name)], '') AS cell
    FROM header_names LEFT JOIN clean_records USING (campaign)
),
inferred AS (
    SELECT campaign, column_name, count(cell) AS n_filled,
        CASE count(cell)
            WHEN 0 THEN 'string'
            WHEN count({_try_cast_sql("cell", "int")}) THEN 'int'
            WHEN count({_try_cast_sql("cell", "bigint")}) THEN 'bigint'
            WHEN count({_try_cast_sql("cell", "double")}) THEN 'double'
            WHEN count({_try_cast_sql("cell", "date")}) THEN 'date'
            ELSE 'string'
        END AS inferred_type
    FROM cells GROUP BY campaign, column_name
)
SELECT *, if(column_name IN ('No_Civiq', 'Nom_parc'), 'string', inferred_type) AS final_type
FROM inferred"""

FILE_AUDIT = f"""
WITH {CSV_LINES_CTE},
marked AS (SELECT *, NOT is_blank AND line <> header AS is_record FROM lines)
SELECT campaign, file_name, count(*) AS n_lines,
    count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (line = header) AS n_header,
    count(*) FILTER (is_record AND len(fields) < len(names)) AS n_short,
    count(*) FILTER (is_record AND len(fields) > len(names)) AS n_long,
    count(*) FILTER (is_record AND len(fields) = len(names)) AS n_good
FROM marked GROUP BY campaign, file_name"""

READER_DISAGREEMENT = f"""
WITH {CSV_LINES_CTE},
sightings AS (
    SELECT campaign, 'lenient' AS reading, {field("Nom_parc")} AS nom_parc FROM lenient_records
    UNION ALL SELECT campaign, 'strict', {field("Nom_parc")} FROM strict_records
    UNION ALL SELECT campaign, 'positional', nullif(fields[7], '') FROM positional_records
)
SELECT nom_parc,
    count(*) FILTER (reading = 'lenient') AS n_lenient,
    count(*) FILTER (reading = 'strict') AS n_strict,
    count(*) FILTER (reading = 'positional') AS n_positional
FROM sightings WHERE campaign = 2016 AND nom_parc IS NOT NULL
GROUP BY nom_parc HAVING n_lenient <> n_strict OR n_lenient <> n_positional"""

CSV_COMMA_REPAIR = f"""
WITH {CSV_LINES_CTE},
known AS (SELECT DISTINCT fields[7] AS nom_parc FROM clean_records WHERE fields[7] <> ''),
too_long AS (
    SELECT *, (len(fields) - len(names))::INT AS n_extra FROM positional_records WHERE n_extra > 0
)
SELECT campaign, file_name, line_no, n_extra, nom_parc
FROM too_long LEFT JOIN known
    ON len(fields) >= 7 + n_extra AND nom_parc = array_to_string(fields[7:7 + n_extra], ',')"""

CAMPAIGN_LOAD = f"""
WITH {CSV_LINES_CTE}
SELECT campaign, file_name, line_no, {_typed_columns(LAYOUT_2016)} FROM clean_records"""

CAMPAIGN_QUARANTINE = f"""
WITH {CSV_LINES_CTE}
SELECT campaign, file_name, line_no,
    CASE WHEN line = header THEN 'repeated_header'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
    END AS reason,
    line
FROM lenient_records WHERE reason IS NOT NULL"""

DELIVERY_RECONCILIATION = f"""
WITH {CSV_LINES_CTE},
filed AS (
    SELECT campaign, {_try_cast_sql(field("tree_id"), "bigint")} AS tree_id, count(*) AS n,
        list({field("Nom_parc")}) AS parks
    FROM clean_records GROUP BY ALL
),
tabled AS (
    SELECT campaign, tree_id, count(*) AS n, list(nullif(nom_parc, '')) AS parks
    FROM treatments WHERE campaign IN (2015, 2016) GROUP BY ALL
),
compared AS (
    SELECT coalesce(f.campaign, t.campaign) AS campaign, coalesce(f.tree_id, t.tree_id) AS tree_id,
        coalesce(f.n, 0) AS n_in_files, coalesce(t.n, 0) AS n_in_table,
        list_min([p FOR p IN f.parks IF list_contains(t.parks, p) IS NOT TRUE]) AS files_park,
        list_min([p FOR p IN t.parks IF list_contains(f.parks, p) IS NOT TRUE]) AS table_park
    FROM filed f FULL JOIN tabled t
        ON f.campaign = t.campaign AND f.tree_id IS NOT DISTINCT FROM t.tree_id
)
SELECT *, CASE WHEN tree_id IS NULL THEN 'untagged'
    WHEN n_in_table = 0 THEN 'files_only' WHEN n_in_files = 0 THEN 'table_only'
    WHEN files_park IS NOT NULL OR table_park IS NOT NULL THEN 'park_differs'
    WHEN n_in_files <> n_in_table THEN 'count_differs' ELSE 'agrees' END AS status
FROM compared"""


def _replace_line_breaks(*columns: str) -> str:
    template = r"nullif(regexp_replace({0}, '\r\n|\r|\n', ' ', 'g'), '') AS {0}"
    return ", ".join(map(template.format, columns))


CAMPAIGN_CSV_EXPORT = f"""
SELECT campaign, tree_id, {_replace_line_breaks("borough", "no_civiq", "street", "species")}, dbh,
    {_replace_line_breaks("nom_parc")}, (treated_at AT TIME ZONE 'UTC')::DATE AS treated_on, x, y,
    {_replace_line_breaks("remark")}
FROM treatments"""
