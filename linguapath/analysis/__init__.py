"""Analyses of activity, waits, appointments and outcomes by language."""
