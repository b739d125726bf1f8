"""Batch jobs: land, compute and store (standalone or as the hourly pipeline), plus maintenance."""
