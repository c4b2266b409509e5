"""Warehouse layer: external schemas over the lake, and loading and refreshing of managed tables."""
