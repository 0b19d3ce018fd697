SELECT provider_ccn, vintage::DATE AS valid_from,
       lead(vintage::DATE) OVER (PARTITION BY provider_ccn ORDER BY vintage) AS valid_to,
       valid_to IS NULL AS is_current, * EXCLUDE (provider_ccn, vintage, tracked, tracked_before)
FROM roster_grid
WHERE tracked IS DISTINCT FROM tracked_before
QUALIFY tracked IS NOT NULL
