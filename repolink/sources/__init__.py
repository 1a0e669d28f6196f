"""Readers that load snapshots, exports, databases and storage into typed tables."""
