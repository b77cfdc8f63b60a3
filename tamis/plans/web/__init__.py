"""Jobs that extract records, rankings and link distances from stored web responses."""
