"""Data quality audits for incoming and stored data. They never modify the audited data."""
