"""Reading source tables with declared schemas and landing new raw batches."""
