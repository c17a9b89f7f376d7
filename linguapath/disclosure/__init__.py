"""Disclosure control for published tables, so speakers of rare languages cannot be identified."""
