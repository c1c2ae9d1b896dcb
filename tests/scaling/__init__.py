"""Scalability tests for shuffle volume and per-task workload."""
