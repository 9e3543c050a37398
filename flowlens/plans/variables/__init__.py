"""Task and process variables: latest values, change history and profiling."""
