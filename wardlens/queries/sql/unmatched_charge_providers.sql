SELECT provider_ccn, total_discharges, total_submitted_charges, last_seen_vintage,
       if(last_seen_vintage IS NULL, 'never_listed', 'exited') AS reason
FROM (SELECT * FROM int_provider_costs QUALIFY release_year = max(release_year) OVER ())
ANTI JOIN dim_provider USING (provider_ccn)
LEFT JOIN (SELECT provider_ccn, max(vintage) AS last_seen_vintage FROM stg_provider GROUP BY ALL) USING (provider_ccn)
