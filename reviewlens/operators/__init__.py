"""DataFrame operators: profiling, text reports, features, training, evaluation."""
