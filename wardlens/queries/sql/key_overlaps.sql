-- The exact key overlap of every charge year with every roster vintage.
SELECT release_year, vintage, len(c.keys) AS charge_providers, len(r.keys) AS roster_providers,
       len(list_intersect(c.keys, r.keys)) AS matched
FROM charge_key_sets c
JOIN roster_key_sets r ON true
