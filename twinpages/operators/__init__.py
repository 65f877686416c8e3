"""DataFrame operators: article ingest, features, similarity joins and pair reports."""
