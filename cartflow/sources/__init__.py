"""Readers and writers: stored tables, the purchase topic, and generated events."""
