SELECT 'stg_provider' AS model, 'overall_star_rating' AS column_name, 'error' AS severity, provider_ccn,
       vintage AS label, overall_star_rating::DOUBLE AS value
FROM stg_provider
WHERE overall_star_rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'int_provider_costs', 'payment_to_charge_ratio', 'warn', provider_ccn, release_year::VARCHAR,
       payment_to_charge_ratio
FROM int_provider_costs
WHERE payment_to_charge_ratio NOT BETWEEN 0 AND 1
