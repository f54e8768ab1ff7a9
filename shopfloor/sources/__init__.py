"""Readers and writers: landed records, the stored star and published datasets."""
