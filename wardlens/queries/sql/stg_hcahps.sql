SELECT as_model_key(facility_id) AS provider_ccn, as_text(hcahps_measure_id) AS measure_id,
       as_text(hcahps_question) AS measure_name, 'Patient Experience' AS measure_domain,
       as_text(hcahps_answer_description) AS answer_description,
       as_number(hcahps_answer_percent) AS answer_percent,
       as_number(hcahps_linear_mean_value) AS linear_mean_value,
       as_integer(patient_survey_star_rating) AS star_rating,
       as_integer(number_of_completed_surveys) AS completed_surveys,
       as_number(survey_response_rate_percent) AS response_rate_percent,
       as_text(patient_survey_star_rating_footnote) AS star_rating_footnote,
       as_text(hcahps_answer_percent_footnote) AS answer_percent_footnote,
       as_text(number_of_completed_surveys_footnote) AS completed_surveys_footnote,
       as_text(survey_response_rate_percent_footnote) AS response_rate_footnote,
       as_date(start_date) AS measurement_start, as_date(end_date) AS measurement_end,
       vintage::DATE AS vintage_date, vintage
FROM hcahps
WHERE facility_id IS NOT NULL AND hcahps_measure_id IS NOT NULL
