"""Whole queries over a folder of tables: batch queries, task-driven jobs and streaming jobs."""
