SELECT quality_measure_key, provider_ccn, measure_domain, measure_id, vintage
FROM fct_quality
ANTI JOIN dim_provider USING (provider_ccn)
