"""Where results go: exports, stored tables, snapshots, refreshed reports, layouts."""
