"""Analyses: one module per business domain, one function per question."""
