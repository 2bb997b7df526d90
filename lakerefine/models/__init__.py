"""Statistical models for detecting and repairing bad values. All row scans run in Spark."""
