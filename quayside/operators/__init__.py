"""DataFrame → DataFrame operators: flattening, conforming, upserts, billing and delivery."""
