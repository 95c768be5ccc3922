"""Table readers and writers: declared-schema scans, snapshots and stored lists."""
