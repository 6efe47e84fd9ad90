"""Machine learning models for link probabilities, match weights, taxonomies and peer groups."""
