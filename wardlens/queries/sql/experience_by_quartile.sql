SELECT charge_quartile, hospitals, round(as_printed(patient_experience_stars), 2)::DOUBLE AS avg_experience_stars,
       round(as_printed(pct_would_recommend), 1)::DOUBLE AS avg_pct_would_recommend
FROM quartile_means
WHERE is_latest AND is_safety_net IS NULL
ORDER BY ALL
