"""Table-level data quality: contracts, quality gates, rule suites and profiling."""
