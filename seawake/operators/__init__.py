"""DataFrame operators: cleaning, encounter search, tracks, rollups, areas, incidents, graphs."""
