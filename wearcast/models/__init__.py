"""Training, persistence and inference for remaining useful life (RUL) models."""
