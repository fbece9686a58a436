"""Data quality jobs that report on raw rows without modifying them."""
