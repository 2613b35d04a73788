"""Readers and writers for landing zone tables, downloaded files and output tables."""
