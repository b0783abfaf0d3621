"""DataFrame operators: keep-first dedupe, medians, nearest-class imputation, history, components."""
