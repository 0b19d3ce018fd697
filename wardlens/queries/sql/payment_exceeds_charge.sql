SELECT provider_ccn, release_year, provider_name, hospital_ownership, is_safety_net, total_submitted_charges,
       total_medicare_payment, payment_to_charge_ratio
FROM int_provider_costs
LEFT JOIN dim_provider USING (provider_ccn)
WHERE payment_to_charge_ratio > 1
