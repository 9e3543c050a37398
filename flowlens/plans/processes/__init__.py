"""Process instance analytics: active and stalled instances, execution paths and related instances."""
