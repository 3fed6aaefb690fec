"""Feature vectors, class balancing, random forests, tree votes and AUC."""
