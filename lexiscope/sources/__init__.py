"""Readers and writers: tab-separated post files, word lists and stored tables."""
