"""DataFrame operators used to build the plans, jobs, reports and streams."""
