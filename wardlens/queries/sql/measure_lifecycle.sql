SELECT measure_domain, measure_id, min(vintage) AS first_vintage, max(vintage) AS last_vintage,
       count(DISTINCT vintage) AS vintage_count, count(DISTINCT provider_ccn) AS providers,
       count(DISTINCT measure_name) AS name_count,
       min(vintage) > min(min(vintage)) OVER (PARTITION BY measure_domain) AS is_added,
       max(vintage) < max(max(vintage)) OVER (PARTITION BY measure_domain) AS is_retired
FROM (SELECT * FROM int_quality_measures UNION ALL BY NAME SELECT * FROM stg_hcahps)
GROUP BY measure_domain, measure_id
