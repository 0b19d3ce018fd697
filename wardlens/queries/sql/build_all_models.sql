SELECT m.model, CASE m.model[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts' END AS layer,
       if(layer = 'marts', 'table', 'view') AS materialization, count(k.model) AS row_count,
       width::BIGINT AS column_count,
       if(m.model = 'stg_footnotes', NULL, count(DISTINCT provider_ccn)) AS provider_count
FROM (VALUES ('stg_provider', 14), ('stg_complications_deaths', 15), ('stg_unplanned_visits', 15),
             ('stg_infections', 15), ('stg_spending_per_patient', 15), ('stg_hcahps', 18), ('stg_footnotes', 4),
             ('stg_inpatient_charges', 8), ('int_quality_measures', 17), ('int_provider_costs', 11),
             ('dim_provider', 14), ('fct_quality', 17), ('mart_cost_vs_quality', 24)) m(model, width)
LEFT JOIN model_keys k ON k.model = m.model
GROUP BY m.model, width
