"""Data quality profiles and audits for trips and the stored raw layer."""
