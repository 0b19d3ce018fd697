SELECT release_year, charge_quartile, hospitals,
       round(as_printed(weighted_avg_charge))::DOUBLE AS avg_charge,
       round(as_printed(overall_star_rating), 2)::DOUBLE AS avg_stars,
       round(as_printed(avg_readmission_rate), 2)::DOUBLE AS avg_readmission,
       round(as_printed(avg_mortality_rate), 2)::DOUBLE AS avg_mortality,
       round(as_printed(medicare_spending_ratio), 3)::DOUBLE AS avg_spending_ratio
FROM quartile_means
WHERE is_safety_net IS NULL
