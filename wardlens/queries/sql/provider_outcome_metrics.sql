SELECT provider_ccn,
       avg(score) FILTER (measure_domain = 'Unplanned Visits' AND starts_with(upper(measure_id), 'READM'))
           AS avg_readmission_rate,
       avg(score) FILTER (measure_domain = 'Complications & Deaths' AND starts_with(upper(measure_id), 'MORT'))
           AS avg_mortality_rate,
       max(score) FILTER (measure_domain = 'Spending') AS medicare_spending_ratio
FROM (SELECT * FROM fct_quality QUALIFY vintage = max(vintage) OVER ())
GROUP BY provider_ccn
