SELECT ['state_and_flag', 'state', 'flag', 'all'][1 + grouping(state, is_safety_net)] AS level, state, is_safety_net,
       count(*) AS hospitals, sum(m.total_discharges)::BIGINT AS total_discharges,
       sum(weighted_avg_charge * m.total_discharges) / sum(m.total_discharges) FILTER (weighted_avg_charge IS NOT NULL)
           AS charge_per_discharge,
       avg(overall_star_rating) AS avg_stars, avg(avg_readmission_rate) AS avg_readmission,
       avg(avg_mortality_rate) AS avg_mortality
FROM mart_cost_vs_quality m
GROUP BY CUBE (state, is_safety_net)
HAVING count(*) > 0
