"""Taxi trip cleaning and the reports built on cleaned trips."""
