"""Readers and writers: delimited extracts, landed files, cleaned CSV."""
