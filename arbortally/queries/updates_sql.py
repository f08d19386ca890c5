"""DuckDB SQL equivalents of `queries.updates`."""

from arbortally.queries.inputs_sql import CORRECTED_CTE, NAMED_TREATMENTS_CTE

APPLY_CORRECTIONS = f"WITH {CORRECTED_CTE} SELECT * FROM corrected"

PARK_COUNTS_UPSERT = f"""
WITH {NAMED_TREATMENTS_CTE}
SELECT campaign, nom_parc,
    count(*) FILTER (received_at < TIMESTAMPTZ '2016-08-01 00:00:00+00') AS n_before,
    count(*) AS n_trees,
    CASE n_before WHEN 0 THEN 'inserted' WHEN n_trees THEN 'unchanged' ELSE 'updated' END AS outcome
FROM named GROUP BY campaign, nom_parc"""
