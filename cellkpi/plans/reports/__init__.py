"""Jobs that report on the warehouse and feed dashboards."""
