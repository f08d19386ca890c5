"""DuckDB SQL equivalents of `queries.campaigns`."""

from arbortally.queries.inputs_sql import NAMED_TREATMENTS_CTE

_PARKS_CTE = f"""{NAMED_TREATMENTS_CTE},
parks AS (SELECT DISTINCT campaign, nom_parc FROM named),
sizes AS (
    SELECT campaign, count(*) AS n_trees, count(nullif(nom_parc, '')) AS n_park_trees,
        count(DISTINCT nullif(nom_parc, '')) AS n_parks
    FROM treatments GROUP BY campaign
)"""

_BOTH_YEAR_COUNTS = """count(*) FILTER (campaign = 2015) AS n_2015,
    count(*) FILTER (campaign = 2016) AS n_2016"""

CAMPAIGN_SUMMARY = f"""
WITH {_PARKS_CTE},
debuts AS (SELECT min(campaign) AS campaign FROM parks GROUP BY nom_parc),
lapses AS (SELECT campaign + 1 AS campaign, nom_parc FROM parks EXCEPT FROM parks)
SELECT campaign, n_trees, n_park_trees, n_park_trees / n_trees AS park_share, n_parks,
    (SELECT count(*) FROM debuts WHERE debuts.campaign = sizes.campaign) AS n_new_parks,
    (SELECT count(*) FROM lapses WHERE lapses.campaign = sizes.campaign) AS n_lapsed_parks
FROM sizes"""

CAMPAIGN_OVERLAP = f"""
WITH {_PARKS_CTE},
pairs AS (
    SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, a.n_parks AS n_a, b.n_parks AS n_b,
        (SELECT count(*) FROM parks p JOIN parks q USING (nom_parc)
            WHERE p.campaign = a.campaign AND q.campaign = b.campaign) AS n_common
    FROM sizes a JOIN sizes b ON a.campaign < b.campaign
)
SELECT *, n_common / nullif(n_a + n_b - n_common, 0) AS jaccard FROM pairs"""

COMMON_PARKS_JOIN = f"""
WITH {NAMED_TREATMENTS_CTE}
SELECT nom_parc, {_BOTH_YEAR_COUNTS}, n_2016 - n_2015 AS n_change
FROM named GROUP BY nom_parc HAVING n_2015 > 0 AND n_2016 > 0"""

PARKS_IN_ONE_YEAR_ONLY = f"""
WITH {NAMED_TREATMENTS_CTE}
SELECT nom_parc, min(campaign) AS campaign, count(*) AS n_trees
FROM named WHERE campaign IN (2015, 2016)
GROUP BY nom_parc HAVING count(DISTINCT named.campaign) = 1"""

PARKS_IN_EVERY_CAMPAIGN = f"""
WITH {NAMED_TREATMENTS_CTE},
counts AS (SELECT nom_parc, campaign, count(*) AS n FROM named GROUP BY ALL)
SELECT row_number() OVER (ORDER BY nom_parc) AS line_no, nom_parc,
    min(n) AS min_trees, max(n) AS max_trees
FROM counts GROUP BY nom_parc
HAVING count(*) = (SELECT count(DISTINCT campaign) FROM treatments)"""

COMMON_ADDRESSES = f"""
SELECT borough, street, no_civiq, {_BOTH_YEAR_COUNTS}
FROM treatments WHERE borough <> '' AND street <> '' AND no_civiq <> ''
GROUP BY borough, street, no_civiq HAVING n_2015 > 0 AND n_2016 > 0"""
