"""Readers for the input tables and raw loads, and the stores that the jobs write to."""
