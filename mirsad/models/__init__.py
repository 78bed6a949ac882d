"""Models trained on stored annotations and human labels."""
