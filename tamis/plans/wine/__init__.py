"""Wine sales: normalized tables, views, updates and analytical queries."""
