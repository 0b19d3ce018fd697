-- Unrounded means per year and quartile: overall, where the safety-net flag is null, and per flag.
SELECT release_year, is_safety_net, charge_quartile, count(*) AS hospitals,
       avg(COLUMNS(['weighted_avg_charge', 'overall_star_rating', 'patient_experience_stars', 'pct_would_recommend',
                    'avg_readmission_rate', 'avg_mortality_rate', 'medicare_spending_ratio'])),
       release_year = (SELECT max(release_year) FROM stg_inpatient_charges) AS is_latest
FROM yearly_marts
WHERE release_year IS NOT NULL
GROUP BY release_year, charge_quartile, ROLLUP (is_safety_net)
