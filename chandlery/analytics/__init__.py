"""Statistics and models over stored candles and dividends."""
