"""Feed and thread jobs for a social network."""
