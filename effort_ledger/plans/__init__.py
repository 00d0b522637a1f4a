"""Jobs built from the operators: the derived tables one run shares, and the entry points."""
