WITH compared AS (
    SELECT *, count(tracked) OVER (PARTITION BY provider_ccn ORDER BY vintage) AS appearances
    FROM roster_grid
    QUALIFY vintage > min(vintage) OVER ()
), attributes AS (
    SELECT provider_ccn, vintage, 'changed' AS change_type,
           unnest(['provider_name', 'state', 'hospital_type', 'hospital_ownership', 'emergency_services',
                   'overall_star_rating']) AS column_name,
           unnest(tracked_before) AS old_value, unnest(tracked) AS new_value
    FROM compared
    WHERE tracked IS NOT NULL AND tracked_before IS NOT NULL
)
SELECT * FROM attributes WHERE old_value IS DISTINCT FROM new_value
UNION ALL BY NAME
SELECT provider_ccn, vintage, if(tracked IS NULL, 'dropped', if(appearances = 1, 'added', 'returned')) AS change_type
FROM compared
WHERE (tracked IS NULL) != (tracked_before IS NULL)
