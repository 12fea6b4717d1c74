"""Readers: stored tables, landing exports and Markdown spec documents."""
