WITH ranked AS (
    SELECT provider_ccn, release_year, dense_rank() OVER (ORDER BY release_year) AS step,
           ntile(4) OVER (PARTITION BY release_year ORDER BY weighted_avg_charge, provider_ccn) AS quartile
    FROM int_provider_costs
    WHERE release_year IS NOT NULL
), years AS (
    SELECT DISTINCT step, release_year FROM ranked
), moves AS (
    SELECT ifnull(a.step, b.step - 1) AS step, ifnull(a.quartile, 0) AS from_quartile,
           ifnull(b.quartile, 0) AS to_quartile
    FROM ranked a
    FULL JOIN ranked b ON b.provider_ccn = a.provider_ccn AND b.step = a.step + 1
)
SELECT a.release_year AS from_year, b.release_year AS to_year, from_quartile, to_quartile, count(*) AS providers
FROM moves
JOIN years a ON a.step = moves.step
JOIN years b ON b.step = moves.step + 1
GROUP BY ALL
