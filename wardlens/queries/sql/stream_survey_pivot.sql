SELECT provider_ccn, vintage, count(*) AS rows_seen,
       max(star_rating) FILTER (measure_id = 'H_STAR_RATING') AS patient_experience_stars,
       max(star_rating) FILTER (measure_id = 'H_HSP_RATING_STAR_RATING') AS overall_hospital_rating_stars,
       max(answer_percent) FILTER (measure_id = 'H_RECMND_DY') AS pct_would_recommend,
       max(completed_surveys) AS survey_responses
FROM stg_hcahps
GROUP BY ALL
