SELECT provider_ccn, row_number() OVER (PARTITION BY provider_ccn ORDER BY volume DESC, drg_code) AS drg_rank,
       drg_code, volume::BIGINT AS discharges, volume / sum(volume) OVER (PARTITION BY provider_ccn) AS discharge_share,
       billed / volume AS weighted_avg_charge
FROM (
    SELECT provider_ccn, drg_code, sum(discharges) AS volume, sum(discharges * avg_submitted_charge) AS billed
    FROM (SELECT * FROM stg_inpatient_charges QUALIFY release_year = max(release_year) OVER ())
    WHERE drg_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY drg_rank <= 3
