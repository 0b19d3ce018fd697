-- The set of normalized provider keys of each roster vintage.
SELECT vintage, list_distinct(list(as_profile_key(facility_id))) AS keys FROM hospital_general_info GROUP BY vintage
