"""Readers and writers. Schemas are always explicit because inference would turn `01` into 1."""
