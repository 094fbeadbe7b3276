"""Readers for the tables and landing folders the jobs consume."""
