"""Training, validation, selection, tuning, persistence and inference for models of log pay."""
