"""Readers for landed tables and writers for the job outputs."""
