"""Incremental runs: file-arrival validation, a streaming tract report, and year-partition upserts."""
