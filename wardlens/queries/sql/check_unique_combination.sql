SELECT model, provider_ccn, measure_id, footnote_code, vintage, count(*) AS occurrences
FROM model_keys
WHERE model IN ('stg_provider', 'stg_complications_deaths', 'stg_unplanned_visits', 'stg_footnotes')
GROUP BY ALL
HAVING occurrences > 1
