"""Generic DataFrame operators: trailing windows, top-1 per group, bridge links,
as-of joins, latest-value tables, ranks and graph components."""
