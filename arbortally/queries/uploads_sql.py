"""DuckDB SQL equivalents of `queries.uploads`."""

from arbortally.queries.inputs_sql import csv_fields, field

_DECODED_CTE = """
as_utf8 AS (SELECT *, try(decode(content)) AS utf8 FROM crew_uploads),
decoded AS (
    SELECT upload_id, file_name, sent_at,
        if(utf8 IS NULL, 'ISO-8859-1', 'UTF-8') AS encoding,
        coalesce(starts_with(utf8, chr(65279)), false) AS had_bom,
        replace(
            coalesce(
                regexp_replace(utf8, '^' || chr(65279), ''),
                array_to_string(list_transform(
                    regexp_extract_all(hex(content), '..'), lambda b: chr(('0x' || b)::INT)), '')),
            chr(13) || chr(10), chr(10)) AS csv_text
    FROM as_utf8
)"""

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'

_RECORDS_CTE = f"""{_DECODED_CTE},
split AS (
    SELECT upload_id, file_name, list_filter(
        regexp_extract_all(csv_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*'), lambda r: r <> '') AS texts
    FROM decoded
),
numbered AS (
    SELECT upload_id, file_name, texts[1] AS header, unnest(texts) AS line,
        generate_subscripts(texts, 1) - 1 AS record_no
    FROM split
),
records AS (
    SELECT *, {csv_fields("line")} AS fields, {csv_fields("header")} AS names
    FROM numbered WHERE record_no > 0
)"""

UPLOAD_DECODE = (
    f"WITH {_DECODED_CTE} SELECT upload_id, encoding, had_bom, csv_text FROM decoded"
)

UPLOAD_SCAN = f"""
WITH {_RECORDS_CTE}
SELECT upload_id, record_no, {field("tree_id")} AS tree_id, {field("Nom_parc")} AS nom_parc,
    {field("No_Civiq")} AS no_civiq, {field("remark")} AS remark
FROM records"""

UPLOAD_LAYOUTS = f"""
WITH {_DECODED_CTE},
headers AS (
    SELECT split_part(ltrim(csv_text, chr(10)), chr(10), 1) AS header, count(*) AS n_uploads
    FROM decoded GROUP BY header
),
split AS (SELECT *, {csv_fields("header")} AS names FROM headers)
SELECT header, n_uploads, if(header = '', 0, len(names))::INT AS n_columns,
    list_position(names, 'Nom_parc') - 1 AS park_index,
    coalesce(park_index = 6, false) AS fits_position
FROM split"""

UPLOAD_LATEST_COUNTS = f"""
WITH {_RECORDS_CTE},
latest AS (
    SELECT upload_id FROM crew_uploads
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY sent_at DESC, upload_id DESC) = 1
)
SELECT {field("Nom_parc")} AS nom_parc, count(*) AS n_trees, count(DISTINCT file_name) AS n_files
FROM records JOIN latest USING (upload_id) WHERE nom_parc IS NOT NULL GROUP BY nom_parc"""
