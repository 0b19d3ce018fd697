SELECT provider_ccn, release_year, count(DISTINCT drg_code) AS drg_count,
       sum(discharges)::BIGINT AS total_discharges,
       fsum(avg_submitted_charge * discharges) AS total_submitted_charges,
       fsum(avg_medicare_payment * discharges) AS total_medicare_payment,
       fsum(avg_total_payment * discharges) AS total_payment,
       total_submitted_charges / total_discharges AS weighted_avg_charge,
       total_medicare_payment / total_discharges AS weighted_avg_medicare_payment,
       if(total_submitted_charges = 0 AND total_medicare_payment IS NOT NULL,
          0, total_medicare_payment / total_submitted_charges) AS payment_to_charge_ratio,
       favg(avg_submitted_charge) AS unweighted_avg_charge
FROM stg_inpatient_charges
GROUP BY provider_ccn, release_year
