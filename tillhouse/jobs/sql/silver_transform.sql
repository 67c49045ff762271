SELECT * FROM ${derive_features}
