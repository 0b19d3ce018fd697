SELECT * FROM fct_quality
