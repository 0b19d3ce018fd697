WITH cohorts AS (
    SELECT *, unnest(['all', 'safety_net', 'other']) AS cohort FROM mart_metrics WHERE place > 1
), pairs AS (
    SELECT cohort, metric,
           (cohort = 'all' OR is_safety_net = (cohort = 'safety_net'))
               AND value + weighted_avg_charge IS NOT NULL AS counted,
           if(counted, weighted_avg_charge, NULL) AS x, if(counted, value, NULL) AS y
    FROM cohorts
), ranked AS (
    SELECT *, if(counted, rank() OVER by_x + count(*) OVER by_x, NULL) AS x_rank,
           if(counted, rank() OVER by_y + count(*) OVER by_y, NULL) AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY cohort, metric ORDER BY round(x, 6)),
           by_y AS (PARTITION BY cohort, metric ORDER BY round(y, 6))
)
SELECT cohort, metric, count(x) AS hospitals,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank), corr(x_rank, y_rank), NULL) AS spearman
FROM ranked
GROUP BY cohort, metric
