"""Risk models: labelled examples, sampling, encoding, neighbour search and classifiers."""
