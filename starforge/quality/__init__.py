"""Data quality checks and audits for the music and arrivals datasets."""
