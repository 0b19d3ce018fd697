SELECT is_safety_net,
       max(avg_stars) FILTER (charge_quartile = 1) AS q1_stars, max(avg_stars) FILTER (charge_quartile = 2) AS q2_stars,
       max(avg_stars) FILTER (charge_quartile = 3) AS q3_stars, max(avg_stars) FILTER (charge_quartile = 4) AS q4_stars
FROM safety_net_quality_gap
GROUP BY ALL
