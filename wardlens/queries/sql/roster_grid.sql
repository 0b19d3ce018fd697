-- Every provider in every vintage. Its tracked values, now and one vintage before, are null where it is absent.
SELECT *, lag(tracked) OVER (PARTITION BY provider_ccn ORDER BY vintage) AS tracked_before
FROM (SELECT DISTINCT provider_ccn FROM stg_provider)
JOIN (SELECT DISTINCT vintage FROM stg_provider) ON true
LEFT JOIN (
    SELECT *, [provider_name, state, hospital_type, hospital_ownership, emergency_services,
               overall_star_rating::VARCHAR] AS tracked
    FROM settled_roster
) USING (provider_ccn, vintage)
