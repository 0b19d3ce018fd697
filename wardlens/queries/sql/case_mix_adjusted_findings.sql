WITH ranked AS (
    SELECT m.*, round(i.charge_index, 9) AS charge_index,
           ntile(4) OVER (
               ORDER BY round(i.charge_index, 9), provider_ccn, provider_name, state, hospital_type,
                        hospital_ownership, overall_star_rating
           ) AS index_quartile
    FROM mart_cost_vs_quality m
    JOIN case_mix_charge_index i USING (provider_ccn, release_year)
), means AS (
    SELECT index_quartile, count(*) AS hospitals,
           avg(COLUMNS('^(charge_index|weighted_avg_charge|overall_star_rating|avg_.*|medicare_spending_ratio)$'))
    FROM ranked
    GROUP BY index_quartile
)
SELECT index_quartile, hospitals, round(as_printed(charge_index), 3)::DOUBLE AS avg_charge_index,
       round(as_printed(weighted_avg_charge))::DOUBLE AS avg_charge,
       round(as_printed(overall_star_rating), 2)::DOUBLE AS avg_stars,
       round(as_printed(avg_readmission_rate), 2)::DOUBLE AS avg_readmission,
       round(as_printed(avg_mortality_rate), 2)::DOUBLE AS avg_mortality,
       round(as_printed(medicare_spending_ratio), 3)::DOUBLE AS avg_spending_ratio
FROM means
