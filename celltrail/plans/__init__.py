"""Jobs that read inputs, apply operators and write the results."""
