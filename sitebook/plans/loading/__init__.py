"""Raw data ingestion: validated loads and CSV import and export."""
