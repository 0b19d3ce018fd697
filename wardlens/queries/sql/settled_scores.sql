-- The greatest score filed for each provider, measure and vintage.
SELECT provider_ccn, measure_domain, measure_id, vintage, max(m.score) AS score
FROM int_quality_measures m
WHERE m.score IS NOT NULL
GROUP BY ALL
