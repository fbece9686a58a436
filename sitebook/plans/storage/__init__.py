"""Storage jobs: optimising file layout for lookups and joins, and archiving old orders."""
