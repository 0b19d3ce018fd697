SELECT provider_ccn, release_year, sum(discharges)::BIGINT AS total_discharges, sum(billed) AS observed_charges,
       sum(discharges * price) AS expected_charges, observed_charges / expected_charges AS charge_index,
       expected_charges / total_discharges / any_value(year_mean) AS case_mix_index
FROM (
    SELECT *, sum(billed) OVER code / sum(discharges) OVER code AS price,
           sum(billed) OVER whole_year / sum(discharges) OVER whole_year AS year_mean
    FROM priced_charges
    WINDOW code AS (PARTITION BY release_year, drg_code), whole_year AS (PARTITION BY release_year)
)
GROUP BY provider_ccn, release_year
