SELECT * EXCLUDE (address, phone_number, vintage_date, vintage),
       (starts_with(lower(hospital_ownership), 'government') OR contains(lower(hospital_ownership), 'tribal'))
           IS TRUE AS is_safety_net,
       ifnull(['Low', 'Average', 'High'][2 + sign(overall_star_rating - 3)], 'Not Rated') AS quality_tier,
       min(vintage_date) OVER (PARTITION BY provider_ccn) AS first_seen_date, vintage_date AS current_as_of
FROM stg_provider
QUALIFY vintage = max(vintage) OVER ()
