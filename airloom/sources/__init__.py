"""Readers that parse API responses, landed files and logs into typed rows."""
