SELECT * EXCLUDE (distortion), round(as_printed(distortion), 2)::DOUBLE AS distortion_pct
FROM (
    SELECT drg_code, count(*) AS row_count, sum(discharges)::BIGINT AS total_discharges,
           fsum(discharges * avg_submitted_charge) / total_discharges AS weighted_avg_charge,
           favg(avg_submitted_charge) AS unweighted_avg_charge,
           100 * (unweighted_avg_charge - weighted_avg_charge) / nullif(weighted_avg_charge, 0) AS distortion
    FROM stg_inpatient_charges
    GROUP BY drg_code
)
