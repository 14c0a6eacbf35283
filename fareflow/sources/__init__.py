"""Readers for the ride tables, the topic source and the keyed metrics table."""
