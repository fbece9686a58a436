"""Table reads with declared schemas, and writes that make jobs restartable."""
