"""Landed pages and manifests, raw-table loads, backups and the paged fetch."""
