SELECT * FROM typed_measures WHERE measure_domain = 'Healthcare-Associated Infections'
