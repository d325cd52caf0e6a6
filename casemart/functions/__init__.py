"""Column expressions for text cleaning, timestamps, CSV parsing and upload notifications."""
