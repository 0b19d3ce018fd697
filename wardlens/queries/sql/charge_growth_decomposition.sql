WITH codes AS (
    SELECT provider_ccn, release_year, drg_code, sum(discharges) AS volume, sum(billed) / sum(discharges) AS price,
           sum(sum(billed)) OVER provider_year / sum(sum(discharges)) OVER provider_year AS mean_charge
    FROM priced_charges
    GROUP BY provider_ccn, release_year, drg_code
    WINDOW provider_year AS (PARTITION BY provider_ccn, release_year)
)
SELECT later.provider_ccn, later.release_year, count(*) AS shared_drgs,
       any_value(later.mean_charge / earlier.mean_charge) AS growth_factor,
       sum(earlier.volume * later.price) / sum(earlier.volume * earlier.price) AS price_factor,
       growth_factor / price_factor AS mix_factor
FROM codes later
JOIN codes earlier ON earlier.provider_ccn = later.provider_ccn AND earlier.drg_code = later.drg_code
                  AND earlier.release_year = later.release_year - 1
GROUP BY later.provider_ccn, later.release_year
