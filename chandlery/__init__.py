"""Chandlery loads, maintains and analyses a market-data store of instruments, candles and dividends on Spark."""

__version__ = "0.1.0"
