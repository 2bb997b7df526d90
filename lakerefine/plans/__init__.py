"""Configuration for the bronze, silver and gold layers, and the jobs that load them."""
