"""Whole jobs (reporting, modelling, diagnostics) and their entry points."""
