"""Training, scoring and evaluation of models built from the event logs."""
