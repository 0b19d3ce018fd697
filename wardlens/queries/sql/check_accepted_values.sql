SELECT model, column_name, value, count(*) AS occurrences, list_contains(allowed, value) AS accepted
FROM (
    SELECT 'stg_provider', 'vintage', vintage, ['2023-01-06', '2024-01-31', '2025-02-19', '2026-02-25']
    FROM stg_provider
    UNION ALL
    SELECT 'int_quality_measures', 'measure_domain', measure_domain,
           ['Complications & Deaths', 'Unplanned Visits', 'Healthcare-Associated Infections', 'Spending']
    FROM int_quality_measures
    UNION ALL
    SELECT 'dim_provider', 'quality_tier', quality_tier, ['High', 'Average', 'Low', 'Not Rated'] FROM dim_provider
    UNION ALL
    SELECT 'mart_cost_vs_quality', 'charge_quartile', charge_quartile::VARCHAR, ['1', '2', '3', '4']
    FROM mart_cost_vs_quality
) found(model, column_name, value, allowed)
GROUP BY ALL
