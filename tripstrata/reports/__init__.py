"""Reports on fares, wait times, routes and demand."""
