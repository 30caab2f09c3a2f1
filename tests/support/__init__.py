"""Shared test utilities: sample tables, brute-force reference jobs and assertion helpers."""
