"""Human task reporting, access control and workload metrics."""
