"""Operational reports on orders and employees."""
