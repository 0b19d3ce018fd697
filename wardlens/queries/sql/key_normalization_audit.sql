SELECT table_name, raw_key, as_model_key(raw_key) AS model_key, as_profile_key(raw_key) AS profile_key, row_count
FROM (SELECT table_name, ifnull(facility_id, rndrng_prvdr_ccn) AS raw_key, count(*) AS row_count
      FROM raw_rows GROUP BY ALL)
WHERE model_key != profile_key
