SELECT quality_measure_key, f.provider_ccn, measure_id, f.vintage, score, r.vintage AS roster_vintage, provider_name,
       hospital_ownership, overall_star_rating
FROM fct_quality f
ASOF LEFT JOIN settled_roster r ON f.provider_ccn = r.provider_ccn AND f.vintage >= r.vintage
