"""CSV table exports for partners and their validation checks."""
