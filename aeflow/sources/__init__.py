"""Readers of the raw inputs, the provider CSV parser, landing loads and table storage."""
