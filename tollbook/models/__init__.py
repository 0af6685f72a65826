"""Machine learning jobs trained on the ledger. None leaks future data into a prediction."""
