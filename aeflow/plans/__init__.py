"""Loads that read and write the layered tables, and the jobs users run."""
