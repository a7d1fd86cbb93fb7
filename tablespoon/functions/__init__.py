"""Scalar column expressions and key assignment used across the jobs."""
