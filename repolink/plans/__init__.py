"""Change plans: DataFrames that describe a run's changes for review before they are applied."""
