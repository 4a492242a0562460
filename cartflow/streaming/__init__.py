"""Structured Streaming: topic and landing-folder sources, idempotent per-batch sinks, stream jobs."""
