SELECT * FROM yearly_marts WHERE release_year = (SELECT max(release_year) FROM stg_inpatient_charges)
