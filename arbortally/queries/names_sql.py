"""DuckDB SQL equivalents of `queries.names`.

Edit distance queries are omitted because DuckDB counts edits in bytes rather than characters.
"""

from arbortally.queries.inputs_sql import NAMED_TREATMENTS_CTE

_FINGERPRINT_EXPR = r"""array_to_string(list_sort(
    regexp_extract_all(upper(strip_accents(nom_parc)), '[\pL\p{Nd}]+')), ' ')"""

_FINGERPRINTED_CTE = f"""{NAMED_TREATMENTS_CTE},
counts AS (
    SELECT nom_parc, count(*) AS n_trees, count(*) FILTER (campaign = 2015) AS in_2015,
        count(*) FILTER (campaign = 2016) AS in_2016
    FROM named GROUP BY nom_parc
),
names AS (SELECT *, {_FINGERPRINT_EXPR} AS fingerprint FROM counts)"""

PARK_SPELLING_VARIANTS = f"""
WITH {_FINGERPRINTED_CTE}
SELECT nom_parc, fingerprint, n_trees, count(*) OVER spelling AS n_spellings,
    (sum(n_trees) OVER spelling)::BIGINT AS group_trees,
    first_value(nom_parc) OVER (spelling ORDER BY n_trees DESC, nom_parc) AS usual_name
FROM names WHERE fingerprint <> '' WINDOW spelling AS (PARTITION BY fingerprint)"""

COMMON_PARKS_ANY_SPELLING = f"""
WITH {_FINGERPRINTED_CTE}
SELECT fingerprint,
    min(nom_parc) FILTER (in_2015 > 0) AS name_2015,
    min(nom_parc) FILTER (in_2016 > 0) AS name_2016,
    sum(in_2015)::BIGINT AS n_2015, sum(in_2016)::BIGINT AS n_2016,
    bool_or(in_2015 > 0 AND in_2016 > 0) AS exact_match
FROM names WHERE fingerprint <> '' GROUP BY fingerprint HAVING n_2015 > 0 AND n_2016 > 0"""

PARK_ALIAS_GROUPS = f"""
WITH RECURSIVE {NAMED_TREATMENTS_CTE},
counts AS (SELECT nom_parc, count(*) AS n_trees FROM named GROUP BY nom_parc),
trees AS (SELECT DISTINCT tree_id, nom_parc FROM named),
links AS (
    SELECT a.nom_parc AS source, b.nom_parc AS target
    FROM trees a JOIN trees b USING (tree_id) GROUP BY ALL HAVING count(*) >= 2
),
reach(nom_parc, other) AS (
    SELECT nom_parc, nom_parc FROM counts
    UNION
    SELECT nom_parc, target FROM reach JOIN links ON other = source
)
SELECT reach.nom_parc, min(other) AS group_name, count(*) AS n_names,
    sum(n_trees)::BIGINT AS group_trees
FROM reach JOIN counts ON other = counts.nom_parc GROUP BY reach.nom_parc"""
