-- The tracked attributes of each provider and vintage; of several rows, the greatest.
SELECT provider_ccn, vintage, provider_name, state, hospital_type, hospital_ownership, emergency_services,
       overall_star_rating
FROM stg_provider
QUALIFY row_number() OVER (
    PARTITION BY provider_ccn, vintage
    ORDER BY provider_name DESC, state DESC, hospital_type DESC, hospital_ownership DESC, emergency_services DESC,
             overall_star_rating DESC
) = 1
