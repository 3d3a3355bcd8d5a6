"""Data quality reports: constraint violations in the extracts and profiles of the raw exports."""
