"""Runnable jobs: each reads the landed tables of a data folder and returns
the job's result DataFrame (writing outputs where the job has them)."""
