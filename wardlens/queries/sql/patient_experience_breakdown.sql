WITH topics AS (
    SELECT measure_name, avg(star_rating) FILTER (charge_quartile = 1) AS cheapest,
           avg(star_rating) FILTER (charge_quartile = 4) AS dearest, dearest - cheapest AS difference
    FROM (SELECT * FROM stg_hcahps QUALIFY vintage = max(vintage) OVER ())
    JOIN mart_cost_vs_quality USING (provider_ccn)
    WHERE star_rating IS NOT NULL AND upper(measure_id) LIKE '%STAR_RATING'
    GROUP BY measure_name
)
SELECT measure_name, round(as_printed(cheapest), 2)::DOUBLE AS q1_lowest_charge,
       round(as_printed(dearest), 2)::DOUBLE AS q4_highest_charge, round(as_printed(difference), 2)::DOUBLE AS gap
FROM topics
ORDER BY gap
