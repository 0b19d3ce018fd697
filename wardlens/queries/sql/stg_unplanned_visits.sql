SELECT * FROM typed_measures WHERE measure_domain = 'Unplanned Visits'
