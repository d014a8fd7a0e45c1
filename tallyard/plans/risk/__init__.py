"""Invoice-to-order reconciliation, rule-based risk labelling, and training models to predict the risk label."""
