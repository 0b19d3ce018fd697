WITH quartiles AS (
    SELECT drg_code, release_year, sorted[(len(sorted) + 3) // 4] AS lower_quartile,
           sorted[(3 * len(sorted) + 3) // 4] AS upper_quartile
    FROM (
        SELECT drg_code, release_year, list_sort(list(avg_submitted_charge)) AS sorted
        FROM stg_inpatient_charges
        WHERE avg_submitted_charge IS NOT NULL
        GROUP BY ALL
    )
)
SELECT provider_ccn, drg_code, release_year, discharges, avg_submitted_charge, lower_quartile, upper_quartile,
       if(avg_submitted_charge > upper_quartile, 'high', 'low') AS side
FROM stg_inpatient_charges
JOIN quartiles USING (drg_code, release_year)
WHERE lower_quartile < upper_quartile
  AND avg_submitted_charge NOT BETWEEN lower_quartile - 3 * (upper_quartile - lower_quartile)
                                   AND upper_quartile + 3 * (upper_quartile - lower_quartile)
