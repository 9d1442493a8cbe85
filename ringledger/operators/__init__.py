"""DataFrame transformations: validation, enrichment, and the skew-safe utilities they are built on."""
