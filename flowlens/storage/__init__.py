"""Storage layer: tables with atomic commits, and scratch space in the cluster's shared folder."""
