"""Readers for the input tables and the downloaded raw files."""
