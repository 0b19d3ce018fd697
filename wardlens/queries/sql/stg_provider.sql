SELECT as_model_key(facility_id) AS provider_ccn, as_text(facility_name) AS provider_name,
       as_text(address) AS address, ifnull(as_text(city), as_text(city_town)) AS city, as_text(state) AS state,
       as_text(zip_code) AS zip_code, ifnull(as_text(county_name), as_text(county_parish)) AS county,
       ifnull(as_text(phone_number), as_text(telephone_number)) AS phone_number,
       trim(COLUMNS(['hospital_type', 'hospital_ownership', 'emergency_services']), ' '),
       as_integer(hospital_overall_rating) AS overall_star_rating, vintage::DATE AS vintage_date, vintage
FROM hospital_general_info
WHERE facility_id IS NOT NULL
