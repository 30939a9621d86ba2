"""Models trained on the action log. Predictive models train on data before a cut-off and score the data after it."""
