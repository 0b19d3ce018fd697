SELECT vintage, len(keys) AS providers,
       if(earlier IS NULL, NULL, len(keys) - len(list_intersect(keys, earlier))) AS new_providers,
       len(earlier) - len(list_intersect(keys, earlier)) AS dropped_providers
FROM (SELECT *, lag(keys) OVER (ORDER BY vintage) AS earlier FROM roster_key_sets QUALIFY count(*) OVER () > 1)
