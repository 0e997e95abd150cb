"""Warehouse layers: staging, history, dimensions, facts, marts, metrics, reports and checks."""
