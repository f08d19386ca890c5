"""DuckDB SQL equivalents of `queries.parks`."""

from arbortally.queries.inputs_sql import NAMED_TREATMENTS_CTE

_KEY_COLUMNS = ["tree_id", "borough", "no_civiq", "street", "species", "nom_parc"]

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT campaign, '{column}' AS column_name,
        count(*) FILTER ({column} IS NULL) AS n_null,
        count(*) FILTER ({column}::VARCHAR = '') AS n_empty,
        count(nullif({column}::VARCHAR, '')) AS n_present,
        count(DISTINCT nullif({column}::VARCHAR, '')) AS n_distinct
    FROM treatments GROUP BY campaign""" for column in [*_KEY_COLUMNS, "remark"])

TOP_VALUES_PER_COLUMN = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name,
        (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS place,
        {column}::VARCHAR AS key_value, count(*) AS n_trees
    FROM treatments WHERE {column}::VARCHAR <> '' GROUP BY {column} QUALIFY place <= 10"""
    for column in _KEY_COLUMNS
)

TOP_PARKS_PER_BOROUGH = f"""
WITH {NAMED_TREATMENTS_CTE}
SELECT campaign, borough,
    (row_number() OVER (
        PARTITION BY campaign, borough ORDER BY count(*) DESC, nom_parc))::INT AS place,
    nom_parc, count(*) AS n_trees
FROM named GROUP BY campaign, borough, nom_parc QUALIFY place <= 10"""

PARK_RANKING = f"""
WITH {NAMED_TREATMENTS_CTE},
counts AS (SELECT nom_parc, count(*) AS n_trees FROM named GROUP BY nom_parc)
SELECT row_number() OVER ranking AS place, nom_parc, n_trees,
    rank() OVER (ORDER BY n_trees DESC) AS shared_rank,
    (sum(n_trees) OVER ranking)::BIGINT AS running_trees,
    sum(n_trees) OVER ranking / sum(n_trees) OVER () AS running_share
FROM counts WINDOW ranking AS (ORDER BY n_trees DESC, nom_parc)"""

COUNT_ROLLUP = """
WITH trees AS (SELECT campaign, borough, nullif(nom_parc, '') AS nom_parc FROM treatments)
SELECT (3 - bit_count(grouping(campaign, borough, nom_parc)))::INT AS level,
    campaign, borough, nom_parc,
    count(*) AS n_trees, count(nom_parc) AS n_park_trees, count(DISTINCT nom_parc) AS n_parks
FROM trees GROUP BY ROLLUP (campaign, borough, nom_parc)"""

_YEARLY_COUNTS = ", ".join(
    f"count(*) FILTER (campaign = {y}) AS n_{y}" for y in range(2011, 2017)
)

PARK_CAMPAIGN_MATRIX = f"""
WITH {NAMED_TREATMENTS_CTE}
SELECT nom_parc, {_YEARLY_COUNTS}, count(*) AS n_trees, min(campaign) AS first_campaign,
    max(campaign) AS last_campaign, count(DISTINCT campaign) AS n_campaigns
FROM named GROUP BY nom_parc"""

REGISTER_COVERAGE = """
WITH mentions AS (
    SELECT nom_parc, park_id FROM park_register
    UNION ALL BY NAME
    SELECT nom_parc, campaign FROM treatments
)
SELECT nom_parc, count(park_id) AS n_entries, count(campaign) AS n_trees,
    max(campaign) AS last_campaign,
    CASE WHEN n_trees = 0 THEN 'never_treated' WHEN n_entries = 0 THEN 'unregistered'
        ELSE 'treated' END AS status
FROM mentions WHERE nom_parc <> '' GROUP BY nom_parc"""

REPEAT_AUDIT = """
SELECT campaign, tree_id, count(*) AS n_rows,
    count(DISTINCT (borough, no_civiq, street, species, nom_parc, dbh, x, y, treated_at, remark))
        AS n_versions,
    count(DISTINCT nullif(nom_parc, '')) AS n_names
FROM treatments WHERE tree_id IS NOT NULL GROUP BY campaign, tree_id HAVING n_rows >= 2"""

RETREATED_TREES = f"""
WITH {NAMED_TREATMENTS_CTE},
trees AS (SELECT DISTINCT campaign, nom_parc, tree_id FROM named WHERE tree_id IS NOT NULL)
SELECT t.campaign, t.nom_parc, count(DISTINCT t.tree_id) AS n_distinct_trees,
    count(DISTINCT e.tree_id) FILTER (e.campaign = t.campaign - 1) AS n_year_before,
    count(DISTINCT e.tree_id) FILTER (e.campaign = t.campaign - 2) AS n_two_years_before,
    count(DISTINCT t.tree_id) FILTER (e.tree_id IS NULL) AS n_first_time
FROM trees t LEFT JOIN (SELECT DISTINCT campaign, tree_id FROM treatments) e
    ON e.tree_id = t.tree_id AND e.campaign < t.campaign
GROUP BY t.campaign, t.nom_parc"""

_LATEST_PARKS_CTE = """
latest_parks AS (
    SELECT tree_id, nom_parc FROM known WHERE nom_parc <> ''
    QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY campaign DESC, nom_parc) = 1
)"""

TREES_DUE = f"""
WITH known AS (FROM treatments WHERE campaign < 2017 AND tree_id IS NOT NULL), {_LATEST_PARKS_CTE},
trees AS (SELECT tree_id, max(campaign) AS last_campaign FROM known GROUP BY tree_id)
SELECT nom_parc, count(*) FILTER (last_campaign = 2015) AS n_due,
    count(*) FILTER (last_campaign < 2015) AS n_overdue,
    count(*) FILTER (last_campaign = 2016) AS n_protected
FROM trees LEFT JOIN latest_parks USING (tree_id) GROUP BY nom_parc HAVING n_due + n_overdue > 0"""

OMITTED_PARK_NAMES = f"""
WITH {NAMED_TREATMENTS_CTE},
reported AS (SELECT campaign, nom_parc, count(*) AS n FROM named GROUP BY ALL),
unnamed AS (
    SELECT campaign, tree_id, count(*) AS n FROM treatments
    WHERE coalesce(nom_parc, '') = '' GROUP BY ALL
),
credited AS (
    SELECT u.campaign, k.nom_parc, coalesce(r.n, 0) AS n_recorded, u.n
    FROM unnamed u JOIN named k USING (tree_id)
    LEFT JOIN reported r ON r.campaign = u.campaign AND r.nom_parc = k.nom_parc
    QUALIFY row_number() OVER (
        PARTITION BY u.campaign, u.tree_id
        ORDER BY k.campaign <> u.campaign, r.n IS NULL, abs(k.campaign - u.campaign),
            k.campaign DESC, k.nom_parc) = 1
)
SELECT campaign, nom_parc, n_recorded, sum(n)::BIGINT AS n_omitted FROM credited GROUP BY ALL"""
