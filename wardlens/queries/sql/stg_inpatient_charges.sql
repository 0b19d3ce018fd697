SELECT as_model_key(rndrng_prvdr_ccn) AS provider_ccn, as_text(drg_cd) AS drg_code,
       as_text(drg_desc) AS drg_description, as_integer(tot_dschrgs) AS discharges,
       as_number(avg_submtd_cvrd_chrg) AS avg_submitted_charge, as_number(avg_tot_pymt_amt) AS avg_total_payment,
       as_number(avg_mdcr_pymt_amt) AS avg_medicare_payment, as_integer(release_year) AS release_year
FROM inpatient_charges
WHERE provider_ccn IS NOT NULL AND discharges > 0
