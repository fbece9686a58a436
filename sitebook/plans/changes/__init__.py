"""Jobs that modify the tables.

Each job writes the new state to its output directory and leaves the input unchanged. Edits are
applied in event-time order, duplicate edits are applied once, and rejected edits are stored with
their violations in "quarantine/<table>_edits".
"""
