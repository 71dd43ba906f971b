"""Table readers with declared schemas, bar validation, snapshots."""
