"""The build pipeline, which transforms four source extracts into seven output tables."""
