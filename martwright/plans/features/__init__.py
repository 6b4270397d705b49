"""The wide mart of weekly pair features and the feature groups joined to build it."""
