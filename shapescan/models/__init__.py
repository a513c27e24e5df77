"""Model fitting: univariate distributions and multivariate classifiers."""
