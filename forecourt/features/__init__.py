"""Model features and preprocessing that is fitted once and can then be applied to new data."""
