"""Structured Streaming versions of the catalog binding, the whitelist and report
extraction.  Each keeps its progress in a checkpoint folder, so a restarted
query resumes where it stopped without losing or repeating input."""
