"""Word and character counts of a corpus."""
