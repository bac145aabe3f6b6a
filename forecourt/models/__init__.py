"""Price models: training, prediction and persistence."""
