SELECT release_year, drg_code, count(DISTINCT provider_ccn) AS providers, sum(discharges)::BIGINT AS total_discharges,
       min(avg_submitted_charge) FILTER (10 * so_far >= everything) AS p10_charge,
       min(avg_submitted_charge) FILTER (2 * so_far >= everything) AS p50_charge,
       min(avg_submitted_charge) FILTER (10 * so_far >= 9 * everything) AS p90_charge,
       p90_charge / p10_charge AS p90_to_p10
FROM (
    SELECT *, sum(discharges) OVER (PARTITION BY release_year, drg_code ORDER BY avg_submitted_charge) AS so_far,
           sum(discharges) OVER (PARTITION BY release_year, drg_code) AS everything
    FROM priced_charges
)
GROUP BY release_year, drg_code
