"""Human- and machine-readable reports, rendered from small result sets of a few rows per rule."""
