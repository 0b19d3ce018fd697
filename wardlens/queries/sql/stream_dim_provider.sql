SELECT * FROM dim_provider
