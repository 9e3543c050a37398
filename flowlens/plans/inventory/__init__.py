"""Deployment inventory: server listings, drift detection and rollout planning for target releases."""
