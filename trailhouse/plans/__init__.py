"""Jobs that process raw JSON through the bronze, silver and gold layers, and the refresh that runs them in order."""
