"""Department populations aggregated from commune-level counts."""
