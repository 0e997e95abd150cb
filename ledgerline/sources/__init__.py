"""Raw billing sources: pull-file scans, raw tables and writers."""
