"""Common table expressions shared by the DuckDB queries."""

NAMED_TREATMENTS_CTE = "named AS (SELECT * FROM treatments WHERE nom_parc <> '')"

LATEST_CHANGES_CTE = """
winners AS (
    SELECT * FROM treatment_changes
    WHERE change_kind IN ('upsert', 'delete') AND campaign IS NOT NULL AND tree_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign, tree_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

CORRECTED_CTE = f"""{LATEST_CHANGES_CTE},
corrected AS (
    SELECT campaign, tree_id, borough, nom_parc, dbh, NULL::BIGINT AS change_id
    FROM treatments ANTI JOIN winners USING (campaign, tree_id)
    UNION ALL
    SELECT campaign, tree_id, borough, nom_parc, dbh, change_id
    FROM winners WHERE change_kind = 'upsert'
)"""


def csv_fields(record: str) -> str:
    """Build a SQL expression that splits a CSV record into a list of fields and unquotes them."""
    return f"""list_transform(
        regexp_extract_all(',' || {record}, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda f: CASE WHEN starts_with(f, '"')
            THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END)"""


def field(header: str) -> str:
    """Build a SQL expression that looks up a field by header, using the `fields` and `names` lists."""
    return f"nullif(fields[list_position(names, '{header}')], '')"


CSV_LINES_CTE = f"""
delivered AS (
    SELECT 2015 AS campaign, * FROM trees_2015_lines
    UNION ALL BY NAME
    SELECT 2016 AS campaign, * FROM trees_2016_lines
),
headers AS (
    SELECT campaign, file_name, arg_min(line, line_no) AS header, min(line_no) AS header_no
    FROM delivered WHERE trim(line, ' ') <> '' GROUP BY ALL
),
lines AS (
    SELECT *, trim(line, ' ') = '' AS is_blank,
        {csv_fields("line")} AS fields, {csv_fields("header")} AS names
    FROM delivered LEFT JOIN headers USING (campaign, file_name)
),
lenient_records AS (SELECT * FROM lines WHERE NOT is_blank AND line_no > header_no),
strict_records AS (SELECT * FROM lenient_records WHERE len(fields) = len(names)),
positional_records AS (SELECT * FROM lenient_records WHERE line <> header),
clean_records AS (SELECT * FROM strict_records WHERE line <> header)"""
