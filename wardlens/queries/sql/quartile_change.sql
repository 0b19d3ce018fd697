SELECT metric, avg(value) FILTER (charge_quartile = 1) AS q1_mean, avg(value) FILTER (charge_quartile = 4) AS q4_mean,
       q4_mean / nullif(q1_mean, 0) AS ratio, 100 * (ratio - 1) AS pct_change
FROM mart_metrics
GROUP BY metric
