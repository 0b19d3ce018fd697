SELECT charge_quartile, count(*) AS hospitals,
       sum(total_submitted_charges) / sum(c.total_discharges) AS charge_per_discharge,
       sum(total_payment) / sum(c.total_discharges) AS payment_per_discharge,
       sum(total_payment) / nullif(sum(total_submitted_charges), 0) AS paid_share,
       sum(total_medicare_payment) / nullif(sum(total_submitted_charges), 0) AS medicare_share
FROM mart_cost_vs_quality
JOIN int_provider_costs c USING (provider_ccn, release_year)
WHERE total_submitted_charges IS NOT NULL AND total_payment IS NOT NULL
GROUP BY charge_quartile
