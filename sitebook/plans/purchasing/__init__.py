"""Purchase costs, prices and anomalies. Duplicate rows of a purchase are always counted once."""
