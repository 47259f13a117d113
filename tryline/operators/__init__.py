"""Reusable DataFrame operators: keyed maintenance, lookups, profiles."""
