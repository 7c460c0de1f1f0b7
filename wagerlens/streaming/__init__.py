"""Structured Streaming versions of the bet-level KPIs and checks."""
