-- The set of normalized provider keys of each charge year.
SELECT release_year, list_distinct(list(as_profile_key(rndrng_prvdr_ccn))) AS keys
FROM inpatient_charges
GROUP BY release_year
