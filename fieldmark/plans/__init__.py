"""Jobs composed from the operators: the bird registry, nest outcomes, data
quality checks and generic event timelines."""
