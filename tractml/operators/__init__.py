"""DataFrame operators: curation, profiles, splits, fitted stages and model reports."""
