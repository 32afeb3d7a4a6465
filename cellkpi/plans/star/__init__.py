"""Jobs that build the star schema, load it into a warehouse and update it incrementally."""
