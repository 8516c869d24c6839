"""Readers for broker data in the landing zone: feeds with explicit schemas and zipped candle archives."""
