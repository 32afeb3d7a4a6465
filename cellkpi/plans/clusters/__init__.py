"""Jobs that cluster readings and towers by radio behavior."""
