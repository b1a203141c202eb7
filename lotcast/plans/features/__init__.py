"""Model inputs and targets."""
