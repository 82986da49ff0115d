"""End-to-end jobs of the three domains, composed from the generic operators."""
