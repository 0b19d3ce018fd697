SELECT model, if(quality_measure_key IS NULL, 'provider_ccn', 'quality_measure_key') AS column_name,
       ifnull(quality_measure_key, provider_ccn) AS value, count(*) AS occurrences
FROM model_keys
WHERE model IN ('int_quality_measures', 'fct_quality', 'dim_provider', 'mart_cost_vs_quality')
GROUP BY ALL
HAVING occurrences > 1
