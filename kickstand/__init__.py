"""Event loading and session analytics for a scooter app, written as PySpark jobs."""
