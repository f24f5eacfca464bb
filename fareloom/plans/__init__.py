"""Jobs that build and maintain the warehouse, defining the target tables, their inputs and the build order."""
