"""Column expressions. Malformed input yields null instead of raising, even in ANSI mode."""
