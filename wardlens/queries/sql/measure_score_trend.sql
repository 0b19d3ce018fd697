SELECT later.*, earlier.vintage AS previous_vintage, earlier.score AS previous_score,
       later.score - earlier.score AS score_change
FROM settled_scores later
ASOF LEFT JOIN settled_scores earlier
    ON later.provider_ccn = earlier.provider_ccn AND later.measure_domain = earlier.measure_domain
   AND later.measure_id = earlier.measure_id AND later.vintage > earlier.vintage
