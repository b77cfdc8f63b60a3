"""Rental listings: preparation, features and models."""
