WITH declared AS (
    SELECT unnest(models) AS model, column_name
    FROM (VALUES ('provider_ccn', ['stg_provider', 'stg_complications_deaths', 'stg_unplanned_visits', 'stg_infections',
                                   'stg_spending_per_patient', 'stg_hcahps', 'int_quality_measures',
                                   'int_provider_costs', 'dim_provider', 'fct_quality', 'mart_cost_vs_quality']),
                 ('measure_id', ['stg_complications_deaths', 'stg_unplanned_visits', 'stg_infections']),
                 ('quality_measure_key', ['int_quality_measures', 'fct_quality']),
                 ('vintage', ['stg_provider']),
                 ('footnote_code', ['stg_footnotes'])) required(column_name, models)
)
SELECT d.model, column_name, count(k.model) AS rows_checked,
       rows_checked - count(CASE column_name WHEN 'provider_ccn' THEN provider_ccn WHEN 'measure_id' THEN measure_id
                                             WHEN 'vintage' THEN vintage WHEN 'footnote_code' THEN footnote_code
                                             ELSE quality_measure_key END) AS failures
FROM declared d
LEFT JOIN model_keys k ON k.model = d.model
GROUP BY d.model, column_name
