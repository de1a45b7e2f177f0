"""Readers and writers: declared-schema table scans, the message envelope, batch-keyed stores."""
