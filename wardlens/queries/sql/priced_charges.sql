-- The charge rows that prices can be compared on, with the total that each bills.
SELECT *, discharges * avg_submitted_charge AS billed
FROM stg_inpatient_charges
WHERE drg_code IS NOT NULL AND release_year IS NOT NULL AND avg_submitted_charge > 0
