SELECT vintage, measure_domain, measure_id, provider_ccn, score, count(*) OVER peers AS peer_count,
       rank() OVER (peers ORDER BY score) AS national_rank,
       100 * percent_rank() OVER (peers ORDER BY score) AS percentile, median(score) OVER peers AS national_median
FROM settled_scores
WINDOW peers AS (PARTITION BY vintage, measure_domain, measure_id)
