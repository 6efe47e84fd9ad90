"""Tools to explain, tune and extend record linkage between facilities and organizations."""
