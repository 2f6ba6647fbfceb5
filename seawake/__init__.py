"""seawake: Spark jobs for ship position reports and close encounters.

Subpackages: `sources` (reading and writing reports and results),
`functions` (column expressions), `operators` (DataFrame -> DataFrame steps),
`plans` (end-to-end jobs over a folder of tables), `streaming` (jobs over
files as they land) and `learn` (Spark ML models).
"""

__version__ = "0.1.0"
