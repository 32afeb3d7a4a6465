"""Jobs that build hourly series and forecast call-drop risk a day ahead."""
