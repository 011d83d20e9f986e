"""Incremental jobs that keep result tables current as new lines land."""
