"""Extraction, cleaning, validation and loading of deliveries."""
