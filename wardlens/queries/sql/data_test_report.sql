WITH failed(model, check_type) AS (
    SELECT model, 'unique' FROM check_unique
    UNION ALL SELECT model, 'unique_combination' FROM check_unique_combination
    UNION ALL SELECT model, 'accepted_values' FROM check_accepted_values WHERE NOT accepted
    UNION ALL SELECT model, 'accepted_range' FROM check_accepted_range
    UNION ALL SELECT 'fct_quality', 'relationships' FROM check_relationships
), declared(model, check_type, column_name, severity) AS (
    VALUES ('int_quality_measures', 'unique', 'quality_measure_key', 'error'),
           ('fct_quality', 'unique', 'quality_measure_key', 'error'),
           ('dim_provider', 'unique', 'provider_ccn', 'error'),
           ('mart_cost_vs_quality', 'unique', 'provider_ccn', 'error'),
           ('stg_provider', 'unique_combination', 'provider_ccn,vintage', 'error'),
           ('stg_complications_deaths', 'unique_combination', 'provider_ccn,measure_id,vintage', 'error'),
           ('stg_unplanned_visits', 'unique_combination', 'provider_ccn,measure_id,vintage', 'error'),
           ('stg_footnotes', 'unique_combination', 'footnote_code,vintage', 'error'),
           ('stg_provider', 'accepted_values', 'vintage', 'error'),
           ('int_quality_measures', 'accepted_values', 'measure_domain', 'error'),
           ('dim_provider', 'accepted_values', 'quality_tier', 'error'),
           ('mart_cost_vs_quality', 'accepted_values', 'charge_quartile', 'error'),
           ('stg_provider', 'accepted_range', 'overall_star_rating', 'error'),
           ('int_provider_costs', 'accepted_range', 'payment_to_charge_ratio', 'warn'),
           ('fct_quality', 'relationships', 'provider_ccn', 'warn')
), counted AS (
    SELECT d.*, count(f.model) AS failures
    FROM declared d
    LEFT JOIN failed f ON f.model = d.model AND f.check_type = d.check_type
    GROUP BY ALL
    UNION ALL
    SELECT model, 'not_null', column_name, 'error', failures FROM check_not_null
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted
