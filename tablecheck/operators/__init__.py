"""The checks: reconciliation, quality, schema, flattening, history and sketches."""
