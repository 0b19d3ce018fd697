-- The mart with one row per metric. A metric keeps one empty row even if the mart has none.
SELECT *, [weighted_avg_charge, overall_star_rating, patient_experience_stars, avg_readmission_rate,
           avg_mortality_rate, medicare_spending_ratio][place] AS value
FROM (VALUES (1, 'weighted_avg_charge'), (2, 'overall_star_rating'), (3, 'patient_experience_stars'),
             (4, 'avg_readmission_rate'), (5, 'avg_mortality_rate'), (6, 'medicare_spending_ratio')) m(place, metric)
LEFT JOIN mart_cost_vs_quality ON true
