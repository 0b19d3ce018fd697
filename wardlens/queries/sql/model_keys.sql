-- The key columns of every row of every model.
SELECT 'stg_provider' AS model, provider_ccn, vintage FROM stg_provider
UNION ALL BY NAME
SELECT 'stg_complications_deaths' AS model, provider_ccn, measure_id, vintage FROM stg_complications_deaths
UNION ALL BY NAME SELECT 'stg_unplanned_visits' AS model, provider_ccn, measure_id, vintage FROM stg_unplanned_visits
UNION ALL BY NAME SELECT 'stg_infections' AS model, provider_ccn, measure_id FROM stg_infections
UNION ALL BY NAME SELECT 'stg_spending_per_patient' AS model, provider_ccn FROM stg_spending_per_patient
UNION ALL BY NAME SELECT 'stg_hcahps' AS model, provider_ccn FROM stg_hcahps
UNION ALL BY NAME SELECT 'stg_footnotes' AS model, footnote_code, vintage FROM stg_footnotes
UNION ALL BY NAME SELECT 'stg_inpatient_charges' AS model, provider_ccn FROM stg_inpatient_charges
UNION ALL BY NAME SELECT 'int_quality_measures' AS model, provider_ccn, quality_measure_key FROM int_quality_measures
UNION ALL BY NAME SELECT 'int_provider_costs' AS model, provider_ccn FROM int_provider_costs
UNION ALL BY NAME SELECT 'dim_provider' AS model, provider_ccn FROM dim_provider
UNION ALL BY NAME SELECT 'fct_quality' AS model, provider_ccn, quality_measure_key FROM fct_quality
UNION ALL BY NAME SELECT 'mart_cost_vs_quality' AS model, provider_ccn FROM mart_cost_vs_quality
