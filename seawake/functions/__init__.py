"""Column expressions: distances, grid keys and UTC calendar units."""
