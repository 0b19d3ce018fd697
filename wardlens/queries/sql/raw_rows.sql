-- The rows of all raw tables, stacked by column name.
SELECT 'hospital_general_info' AS table_name, vintage AS label, * FROM hospital_general_info
UNION ALL BY NAME SELECT 'complications_deaths' AS table_name, vintage AS label, * FROM complications_deaths
UNION ALL BY NAME SELECT 'unplanned_visits' AS table_name, vintage AS label, * FROM unplanned_visits
UNION ALL BY NAME SELECT 'infections' AS table_name, vintage AS label, * FROM infections
UNION ALL BY NAME SELECT 'spending_per_patient' AS table_name, vintage AS label, * FROM spending_per_patient
UNION ALL BY NAME SELECT 'hcahps' AS table_name, vintage AS label, * FROM hcahps
UNION ALL BY NAME SELECT 'footnote_crosswalk' AS table_name, vintage AS label, * FROM footnote_crosswalk
UNION ALL BY NAME SELECT 'inpatient_charges' AS table_name, release_year AS label, * FROM inpatient_charges
