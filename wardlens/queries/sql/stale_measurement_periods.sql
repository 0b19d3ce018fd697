WITH usual AS (
    SELECT DISTINCT ON (vintage, measure_domain, measure_id)
           vintage, measure_domain, measure_id, measurement_end AS usual_end, count(DISTINCT provider_ccn) AS providers
    FROM int_quality_measures
    WHERE measurement_end IS NOT NULL
    GROUP BY ALL
    ORDER BY providers DESC, usual_end DESC
)
SELECT provider_ccn, measure_domain, measure_id, vintage, score, measurement_end, usual_end,
       usual_end - measurement_end AS days_behind
FROM int_quality_measures
JOIN usual USING (vintage, measure_domain, measure_id)
WHERE score IS NOT NULL AND days_behind > 0
