"""Fast approximate aggregations using sketches whose size is bounded regardless of row count."""
