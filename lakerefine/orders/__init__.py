"""Configuration-driven pipelines for orders and line items."""
