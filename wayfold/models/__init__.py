"""Travel models. Predictive models are evaluated on a time-based holdout set."""
