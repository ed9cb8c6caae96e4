"""Model training. An example is a row with a `label` and a `features` array of feature indices."""
