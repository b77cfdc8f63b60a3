"""Product data cleaning and price conversion to euros."""
