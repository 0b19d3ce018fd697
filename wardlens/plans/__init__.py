"""Lazy query plans for the warehouse's 13 models, from staging to marts, and their data quality checks."""
