"""Readers that parse landed extracts and history files into typed bar rows."""
