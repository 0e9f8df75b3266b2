"""Readers and writers for the property-market tables."""
