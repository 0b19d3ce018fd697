SELECT * FROM int_provider_costs
