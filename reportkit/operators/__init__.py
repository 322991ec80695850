"""DataFrame transformations: recoding, unpivots, validation, ledger folds, routing checks, tree walks."""
