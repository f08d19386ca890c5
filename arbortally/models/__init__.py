"""Models trained on the data: the name matcher and the workload forecast."""
