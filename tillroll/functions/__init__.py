"""Column expressions for business rules and calculations shared across jobs."""
