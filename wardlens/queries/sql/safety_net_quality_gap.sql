SELECT is_safety_net, charge_quartile, hospitals, round(as_printed(weighted_avg_charge))::DOUBLE AS avg_charge,
       round(as_printed(overall_star_rating), 2)::DOUBLE AS avg_stars
FROM quartile_means
WHERE is_latest AND is_safety_net IS NOT NULL
ORDER BY ALL
