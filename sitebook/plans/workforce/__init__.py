"""Who works where, when, with whom and under whom."""
