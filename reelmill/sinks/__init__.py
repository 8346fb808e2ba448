"""Writers that publish tables atomically."""
