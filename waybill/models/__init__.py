"""Models trained on silver. Each job trains on data before a cutoff date and is evaluated on the rest."""
