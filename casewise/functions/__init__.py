"""Column functions: strict parsing of dates and numbers, JSON messages, typed items."""
