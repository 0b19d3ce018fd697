"""Streaming jobs that keep raw tables and models up to date as files and rows arrive.

Late data is always accepted, so there are no watermarks. Each stream checkpoints under its output directory
and resumes from there after a restart, without losing or duplicating rows. Sources must be append-only: a table
overwritten by a batch load would be reingested as new files.
"""
