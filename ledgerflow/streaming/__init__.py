"""Streaming helpers: running queries to completion, exactly-once per-batch writers, running counts and live previews."""
