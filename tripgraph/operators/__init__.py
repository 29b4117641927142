"""DataFrame-in, DataFrame-out operators for trips, station graphs and link graphs."""
