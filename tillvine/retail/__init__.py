"""Profiling, cleaning and reporting for online retail invoice lines."""
