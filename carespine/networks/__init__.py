"""Graph analyses: NPI successors, organization hierarchies, health systems and billing networks."""
