SELECT vintage, count(*) AS providers, list_unique(flatten(list(ids)))::BIGINT AS distinct_measures,
       avg(len(ids)) AS avg_measures_per_provider, min(len(ids)) AS min_measures, max(len(ids)) AS max_measures
FROM (SELECT vintage, list(DISTINCT measure_id) AS ids FROM stg_hcahps GROUP BY vintage, provider_ccn)
GROUP BY vintage
