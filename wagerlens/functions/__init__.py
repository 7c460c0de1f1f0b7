"""Column helpers: exact rounding, calendar keys, distributed ranks, distributions."""
