"""Jobs composed from the operators: dataset specs, silver, gold and the delivery pipeline."""
