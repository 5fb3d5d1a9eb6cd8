"""Analyze status reports from past runs: progress, failure causes and forecasts."""
