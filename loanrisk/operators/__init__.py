"""DataFrame -> DataFrame operators of the loan-risk workload."""
