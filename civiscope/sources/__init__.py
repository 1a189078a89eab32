"""Data sources: historical tables, the live message log and manually maintained lookup files."""
