"""Load plans that use the stored data to determine what to request from the broker next."""
