SELECT * EXCLUDE (release_year)
FROM findings_by_release_year
WHERE release_year = (SELECT max(release_year) FROM stg_inpatient_charges)
ORDER BY ALL
