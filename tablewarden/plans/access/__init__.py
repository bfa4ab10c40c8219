"""Access control jobs that derive permissions from the log of grants, roles and requests."""
