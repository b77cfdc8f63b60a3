"""Contact data cleaning and validation."""
