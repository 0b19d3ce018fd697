SELECT table_name, column_name, count(DISTINCT label) FILTER (value IS NOT NULL) AS populated_labels,
       count(DISTINCT label) AS total_labels, min(label) FILTER (value IS NOT NULL) AS first_label,
       max(label) FILTER (value IS NOT NULL) AS last_label, count(value) AS filled_rows
FROM raw_cells
GROUP BY ALL
HAVING filled_rows > 0 AND populated_labels < total_labels
