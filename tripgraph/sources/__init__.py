"""Readers and writers for trip files, edge lists, result lines and stored tables."""

from tripgraph.sources.edges import EDGE_SCHEMA, read_edges
from tripgraph.sources.lines import number_rows, read_result_lines, write_result_lines
from tripgraph.sources.tables import read_table
from tripgraph.sources.trips import TRIP_FIELDS, TRIP_SCHEMA, read_trips

__all__ = [
    "EDGE_SCHEMA",
    "TRIP_FIELDS",
    "TRIP_SCHEMA",
    "number_rows",
    "read_edges",
    "read_result_lines",
    "read_table",
    "read_trips",
    "write_result_lines",
]
