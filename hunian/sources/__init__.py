"""Table scans, CSV files, landing appends and served snapshots."""
