"""Readers for export files, landing data and the stored star schema."""
