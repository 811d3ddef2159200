"""Table operators that Spark does not offer as one call: global and per-group
ranking that stays distributed, and the binned range join."""
