"""DataFrame operators: joins, aggregates, rankings, set operations and the
custom operators (sketches, graphs, recommendations, sessions) built on them."""
