"""Plans: complete jobs built from the operators, with their inputs, outputs and defaults."""
