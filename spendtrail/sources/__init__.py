"""Feed readers and storage for tables, views and models."""
