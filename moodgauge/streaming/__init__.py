"""Structured Streaming versions of the severity, prevalence and arrival counts."""
