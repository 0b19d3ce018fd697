-- The provider mart for every charge year, with quartiles cut within the year.
SELECT provider_ccn, provider_name, state, hospital_type, hospital_ownership, is_safety_net, overall_star_rating,
       quality_tier, total_discharges, drg_count, COLUMNS('weighted_avg_|_to_charge_'),
       round(as_printed(difference), 2)::DOUBLE AS weighting_gap,
       o.* EXCLUDE (provider_ccn), e.* EXCLUDE (provider_ccn),
       ntile(4) OVER (
           PARTITION BY release_year
           ORDER BY weighted_avg_charge, provider_ccn, provider_name, state, hospital_type, hospital_ownership,
                    is_safety_net, overall_star_rating, quality_tier
       ) AS charge_quartile,
       release_year
FROM dim_provider
JOIN (SELECT *, unweighted_avg_charge - weighted_avg_charge AS difference FROM int_provider_costs)
    USING (provider_ccn)
LEFT JOIN provider_outcome_metrics o USING (provider_ccn)
LEFT JOIN patient_experience_pivot e USING (provider_ccn)
