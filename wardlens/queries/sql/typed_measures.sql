-- All four measure sources at once. Stacking by name leaves null the columns that a source lacks.
SELECT as_model_key(facility_id) AS provider_ccn, trim(COLUMNS(['measure_id', 'measure_name']), ' '),
       measure_domain, as_number(score) AS score, as_integer(denominator) AS denominator,
       as_number(lower_estimate) AS lower_estimate, as_number(higher_estimate) AS higher_estimate,
       as_text(compared_to_national) AS compared_to_national,
       as_integer(number_of_patients_returned) AS patients_returned, as_text(footnote) AS footnote_code,
       as_date(start_date) AS measurement_start, as_date(end_date) AS measurement_end,
       vintage::DATE AS vintage_date, vintage
FROM (
    SELECT 'Complications & Deaths' AS measure_domain, * FROM complications_deaths
    UNION ALL BY NAME SELECT 'Unplanned Visits' AS measure_domain, * FROM unplanned_visits
    UNION ALL BY NAME SELECT 'Healthcare-Associated Infections' AS measure_domain, * FROM infections
    UNION ALL BY NAME SELECT 'Spending' AS measure_domain, * FROM spending_per_patient
)
WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL
