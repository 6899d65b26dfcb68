"""Models trained on the archive. Predictive models are evaluated on the statuses from its last day."""
