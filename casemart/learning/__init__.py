"""Machine learning on case data: classification, clustering, topic modeling and forecasting."""
