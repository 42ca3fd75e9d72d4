"""DataFrame-to-DataFrame operators the analyses are built from."""
