"""Streaming jobs: running duty counts, roster-edit upserts and continuous extraction."""
