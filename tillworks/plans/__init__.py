"""Retail business logic, expressed as DataFrame transformations."""
