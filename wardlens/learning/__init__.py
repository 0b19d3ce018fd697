"""ML models trained on the warehouse: peer groups, price indices, star ratings, exits and score imputation."""
