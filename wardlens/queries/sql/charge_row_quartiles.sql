SELECT provider_ccn, drg_code, release_year, discharges, avg_submitted_charge,
       ntile(4) OVER (ORDER BY avg_submitted_charge, provider_ccn, drg_code, release_year, discharges) AS bucket
FROM stg_inpatient_charges
