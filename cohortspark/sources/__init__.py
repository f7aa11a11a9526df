"""Readers and writers: declared-schema table scans, delimited text, sparse sample text and model stores."""
