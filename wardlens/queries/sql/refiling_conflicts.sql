WITH filed(model, label, grain, content) AS (
    SELECT 'stg_provider', vintage, [provider_ccn], to_json(t) FROM stg_provider t
    UNION ALL
    SELECT 'stg_complications_deaths', vintage, [provider_ccn, measure_id], to_json(t) FROM stg_complications_deaths t
    UNION ALL
    SELECT 'stg_unplanned_visits', vintage, [provider_ccn, measure_id], to_json(t) FROM stg_unplanned_visits t
    UNION ALL
    SELECT 'stg_infections', vintage, [provider_ccn, measure_id], to_json(t) FROM stg_infections t
    UNION ALL
    SELECT 'stg_spending_per_patient', vintage, [provider_ccn, measure_id], to_json(t) FROM stg_spending_per_patient t
    UNION ALL
    SELECT 'stg_hcahps', vintage, [provider_ccn, measure_id], to_json(t) FROM stg_hcahps t
    UNION ALL
    SELECT 'stg_footnotes', vintage, [footnote_code], to_json(t) FROM stg_footnotes t
    UNION ALL
    SELECT 'stg_inpatient_charges', release_year::TEXT, [provider_ccn, drg_code], to_json(t)
    FROM stg_inpatient_charges t
)
SELECT model, label, count(*) AS distinct_keys, count(*) FILTER (filings > 1 AND versions = 1) AS copied_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys, sum(filings)::BIGINT - count(*) AS surplus_rows
FROM (SELECT model, label, grain, count(*) AS filings, count(DISTINCT content) AS versions FROM filed GROUP BY ALL)
GROUP BY model, label
