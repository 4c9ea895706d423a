"""DataFrame-to-DataFrame operators: ingest, flatten, relational helpers, gold marts, acquisition."""
