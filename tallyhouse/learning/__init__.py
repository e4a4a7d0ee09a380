"""Machine learning models trained on warehouse data: churn, customer value, lead scores, segments and forecasts."""
