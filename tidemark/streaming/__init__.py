"""Structured Streaming: traffic decoding, sessionization, enrichment and their sinks."""
