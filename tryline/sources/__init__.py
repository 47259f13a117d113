"""Readers: landed tables, landed JSON documents, manifests and lookups."""
