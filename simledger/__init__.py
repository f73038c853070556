"""simledger: allocate a device fleet's SIM connectivity bills to the entities that owned the devices.

The library is a set of pure DataFrame functions.  `sources` reads and writes the landed data,
`functions` holds column expressions, `operators` the reusable relational building blocks
(interval expansion, as-of state, ordered first values, owner choice, pivots, attribution),
`plans` composes them into the fleet, SIM, invoice and report pipelines, and `streaming` runs the
incremental variants.  `jobs` exposes every pipeline as a function of (spark, tables_dir).
"""

__all__ = ["config", "schemas", "jobs"]
