"""Readers and writers: dump XML, pair tables and saved metrics files."""
