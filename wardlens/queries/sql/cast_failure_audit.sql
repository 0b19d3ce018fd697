WITH spellings AS (
    SELECT table_name, column_name, value AS raw_value, count(*) AS occurrences FROM raw_cells GROUP BY ALL
    UNION ALL
    SELECT 'inpatient_charges', 'release_year', release_year, count(*) FROM inpatient_charges GROUP BY release_year
)
SELECT *
FROM spellings
WHERE raw_value IS NOT NULL AND CASE
    WHEN column_name IN ('score', 'lower_estimate', 'higher_estimate', 'hcahps_answer_percent',
                         'hcahps_linear_mean_value', 'survey_response_rate_percent', 'avg_submtd_cvrd_chrg',
                         'avg_tot_pymt_amt', 'avg_mdcr_pymt_amt') THEN as_number(raw_value) IS NULL
    WHEN column_name IN ('hospital_overall_rating', 'denominator', 'number_of_patients_returned',
                         'patient_survey_star_rating', 'number_of_completed_surveys', 'tot_dschrgs',
                         'release_year') THEN as_integer(raw_value) IS NULL
    WHEN column_name IN ('start_date', 'end_date') THEN as_date(raw_value) IS NULL
END
