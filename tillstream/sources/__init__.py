"""Readers and writers: landed topics, parsed logs and change envelopes, files."""
