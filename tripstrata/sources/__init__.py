"""Readers and writers for monthly files, the staging directory, the raw layer and keyed tables."""
