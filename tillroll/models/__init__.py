"""Models trained on the event log and product catalogue. Predictive models train only on data before a cut-off."""
