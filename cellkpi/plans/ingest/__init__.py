"""Jobs that profile raw sources and parse them into typed rows."""
