"""Jobs that load and maintain stored tables. Each job is atomic and idempotent."""
