"""Sales reports. Their `sales` arguments are valid sales lines, including returns."""
