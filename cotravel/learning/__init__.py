"""Models trained on the log: classification, forecasting, clustering, embeddings and plate recovery."""
