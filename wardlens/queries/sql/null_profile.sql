SELECT *, 100 * null_count / row_count AS null_pct,
       null_count = max(null_count) OVER (PARTITION BY table_name, label) AS is_worst
FROM (
    SELECT table_name, label, column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count
    FROM raw_cells
    GROUP BY ALL
)
