"""Readers and writers for delivered CSV files, raw tables and materialized models."""
