"""Storage layer for persisting job results and safely replacing existing data."""
